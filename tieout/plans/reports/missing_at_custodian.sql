-- uses: flagged_book_only, instrument_dimension, typed_securities
SELECT as_of_date, instrument_code, short_name, in_managed_breaks, in_fund_breaks, book_qty,
       security_id, issue_date, maturity_date, unit_price,
       round(unit_price * book_qty, 6)::DECIMAL(38, 6) AS notional
FROM flagged_book_only
LEFT JOIN instrument_dimension USING (as_of_date, instrument_code)
JOIN typed_securities USING (instrument_code)
SEMI JOIN position_history USING (as_of_date, security_id)
