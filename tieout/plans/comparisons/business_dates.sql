-- The dates of the holder comparison, each with its neighbours.
-- uses: reconcile_holders
SELECT as_of_date,
       lag(as_of_date) OVER (ORDER BY as_of_date) AS previous_date,
       lead(as_of_date) OVER (ORDER BY as_of_date) AS next_date
FROM (SELECT DISTINCT as_of_date FROM reconcile_holders)
