-- uses: account_records, typed_securities
WITH compared AS (
    SELECT security_id, instrument_code, as_of_date,
           unnest(['instrument_type', 'issue_date', 'maturity_date']) AS attribute,
           unnest([custody.instrument_type, custody.issue_date::VARCHAR,
                   custody.maturity_date::VARCHAR]) AS custody_value,
           unnest([book.instrument_type, book.issue_date::VARCHAR,
                   book.maturity_date::VARCHAR]) AS book_value
    FROM account_records AS custody JOIN typed_securities AS book USING (instrument_code)
)
SELECT security_id, attribute, custody_value, book_value, instrument_code,
       count(*) AS line_count, min(as_of_date) AS first_date, max(as_of_date) AS last_date
FROM compared
WHERE custody_value <> book_value
GROUP BY ALL
