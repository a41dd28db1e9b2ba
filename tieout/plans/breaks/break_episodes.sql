-- uses: reconcile_instruments
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY as_of_date DESC) AS age FROM reconcile_instruments
), runs AS (
    SELECT *, age + row_number() OVER (PARTITION BY instrument_code ORDER BY as_of_date) AS run
    FROM numbered
    WHERE diff <> 0
)
SELECT instrument_code,
       min(as_of_date) AS start_date,
       max(as_of_date) AS end_date,
       count(*) AS days,
       arg_min(diff, as_of_date) AS first_diff,
       arg_max(diff, as_of_date) AS last_diff,
       max(abs(diff)) AS max_abs_diff,
       min(age) = 1 AS is_open
FROM runs
GROUP BY instrument_code, run
