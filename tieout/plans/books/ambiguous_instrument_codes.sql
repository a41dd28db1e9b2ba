-- uses: typed_securities
SELECT instrument_code,
       count(*) AS security_count,
       min(security_id) AS first_security_id,
       count(*) FILTER (security_id IN (SELECT security_id FROM position_history)) AS held_count,
       count(DISTINCT type_id) AS type_count,
       count(DISTINCT maturity_date) AS maturity_count,
       count(DISTINCT unit_price) AS price_count,
       type_count > 1 OR maturity_count > 1 OR price_count > 1 AS conflicting
FROM typed_securities
WHERE instrument_code NOT IN ('760199', '210100', '100000')
GROUP BY instrument_code
HAVING count(*) > 1
