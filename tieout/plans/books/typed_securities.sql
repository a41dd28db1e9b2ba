-- Every security, cleaned and with its type name if it has one.
SELECT security_id,
       nullif(trim(instrument_code, E' \t\r\n'), '') AS instrument_code,
       type_id,
       nullif(trim(instrument_type, E' \t\r\n'), '') AS instrument_type,
       description,
       issue_date::DATE AS issue_date,
       maturity_date::DATE AS maturity_date,
       unit_price
FROM securities LEFT JOIN security_types USING (type_id)
