-- uses: fund_breaks, managed_breaks, own_account_report, missing_at_custodian, missing_in_book
WITH labelled_missing AS (
    SELECT * REPLACE (if(in_managed_breaks, 'Sim', 'Não') AS in_managed_breaks,
                      if(in_fund_breaks, 'Sim', 'Não') AS in_fund_breaks)
    FROM missing_at_custodian
), cells (sheet, as_of_date, instrument_code, texts) AS (
    SELECT 'fund_breaks', as_of_date, instrument_code,
           [UNPACK(COLUMNS(* EXCLUDE (as_of_date))::VARCHAR)] FROM fund_breaks
    UNION ALL
    SELECT 'managed_breaks', as_of_date, instrument_code,
           [UNPACK(COLUMNS(* EXCLUDE (as_of_date))::VARCHAR)] FROM managed_breaks
    UNION ALL
    SELECT 'own_account_report', as_of_date, instrument_code,
           [UNPACK(COLUMNS(* EXCLUDE (as_of_date))::VARCHAR)] FROM own_account_report
    UNION ALL
    SELECT 'missing_at_custodian', as_of_date, instrument_code,
           [UNPACK(COLUMNS(* EXCLUDE (as_of_date))::VARCHAR)] FROM labelled_missing
    UNION ALL
    SELECT 'missing_in_book', as_of_date, instrument_code,
           [UNPACK(COLUMNS(* EXCLUDE (as_of_date))::VARCHAR)] FROM missing_in_book
), lines AS (
    SELECT sheet, as_of_date, instrument_code,
           array_to_string([
               CASE WHEN cell IS NULL THEN 'NA'
                    WHEN regexp_matches(cell, '[;"\r\n]')
                        THEN '"' || replace(cell, '"', '""') || '"'
                    ELSE cell END
               FOR cell IN texts], ';') AS line
    FROM cells
)
SELECT sheet, as_of_date,
       row_number() OVER (
           PARTITION BY sheet, as_of_date ORDER BY instrument_code NULLS LAST, line) AS row_no,
       line
FROM lines
