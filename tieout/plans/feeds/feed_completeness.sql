-- uses: feed_lines
WITH files AS (
    SELECT feed, ending, participant, as_of_date,
           count(*) AS line_count, max(received_at) AS received_at
    FROM feed_lines
    WHERE as_of_date IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT feed, ending, participant,
           unnest(generate_series((SELECT min(as_of_date) FROM files),
                                  (SELECT max(as_of_date) FROM files),
                                  INTERVAL 1 DAY))::DATE AS as_of_date
    FROM (SELECT DISTINCT feed, ending, participant FROM files)
)
SELECT feed, participant, as_of_date,
       participant || strftime(as_of_date, '_%y%m%d_') || ending AS file_name,
       as_of_date + if(isodow(as_of_date) = 5, 3, 1) AS run_date,
       coalesce(line_count, 0) AS line_count,
       received_at,
       CASE WHEN received_at IS NULL THEN 'missing'
            WHEN received_at::DATE > run_date THEN 'late'
            ELSE 'on_time' END AS status
FROM expected LEFT JOIN files USING (feed, ending, participant, as_of_date)
WHERE isodow(as_of_date) <= 5
