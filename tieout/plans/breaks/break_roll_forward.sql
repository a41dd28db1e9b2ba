-- uses: reconcile_holders, previous_positions
SELECT as_of_date,
       count(*) FILTER (diff_before <> 0) AS opening,
       count(*) FILTER (diff <> 0 AND coalesce(diff_before, 0) = 0) AS opened,
       count(*) FILTER (diff_before <> 0 AND coalesce(diff, 0) = 0) AS cleared,
       count(*) FILTER (diff <> 0 AND diff_before <> 0 AND diff <> diff_before) AS changed,
       count(*) FILTER (diff <> 0 AND diff = diff_before) AS unchanged,
       count(*) FILTER (diff <> 0) AS closing
FROM reconcile_holders FULL JOIN previous_positions USING (as_of_date, tax_id, instrument_code)
GROUP BY ALL
