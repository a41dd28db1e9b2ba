-- uses: reconcile_instruments, typed_securities
SELECT as_of_date, instrument_code, book_qty, security_id, unit_price,
       round(unit_price * book_qty, 6)::DECIMAL(38, 6) AS notional
FROM reconcile_instruments JOIN typed_securities USING (instrument_code)
WHERE book_only
