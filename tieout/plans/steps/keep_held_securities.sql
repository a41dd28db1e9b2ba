-- uses: attach_unit_price
SELECT * FROM attach_unit_price SEMI JOIN position_history USING (as_of_date, security_id)
