-- uses: holder_breaks
SELECT tax_id, instrument_code,
       if(bool_or(next_date IS NULL), 'open', 'closed') AS status,
       min(as_of_date) AS first_date,
       max(as_of_date) AS last_date,
       last(next_date ORDER BY as_of_date) AS closed_date,
       count(*) AS days_broken,
       count(*) FILTER (coalesce(diff_before, 0) = 0) AS times_opened,
       arg_max(diff, as_of_date) AS last_diff
FROM holder_breaks
GROUP BY ALL
