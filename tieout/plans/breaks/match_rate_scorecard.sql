-- uses: reconcile_holders, master_types
WITH typed AS (
    SELECT * REPLACE (coalesce(instrument_type, 'NA') AS instrument_type)
    FROM reconcile_holders LEFT JOIN master_types USING (instrument_code)
)
SELECT as_of_date, instrument_type,
       count(*) AS positions,
       count(*) FILTER (diff = 0) AS matched,
       count(*) FILTER (diff <> 0 AND coalesce(custody_qty, 0) = 0) AS book_only,
       count(*) FILTER (diff <> 0 AND coalesce(book_qty, 0) = 0) AS custody_only,
       count(*) FILTER (diff <> 0 AND custody_qty <> 0 AND book_qty <> 0) AS both_sides,
       count(DISTINCT tax_id) FILTER (diff <> 0) AS holders_with_breaks,
       count(*) FILTER (diff = 0) / count(*) AS match_rate
FROM typed
GROUP BY CUBE (as_of_date, instrument_type)
HAVING count(*) > 0
