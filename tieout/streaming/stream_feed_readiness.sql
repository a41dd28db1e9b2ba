-- uses: feed_lines
SELECT if(feed IN ('omnibus', 'holder'), 'managed', 'fund') AS segment,
       participant, as_of_date,
       max(received_at) FILTER (feed IN ('omnibus', 'fund')) AS positions_at,
       max(received_at) FILTER (feed IN ('holder', 'registry')) AS companion_at,
       if(count(DISTINCT feed) = 2, max(received_at), NULL) AS ready_at,
       count(*) AS line_count
FROM feed_lines
WHERE as_of_date IS NOT NULL
GROUP BY ALL
