-- uses: read_holder_positions, client_directory, clean_persons
WITH records AS (
    SELECT *, as_of_date = max(as_of_date) OVER (PARTITION BY tax_id) AS is_latest
    FROM read_holder_positions
    WHERE tax_id IS NOT NULL AND tax_id NOT IN (SELECT tax_id FROM client_directory WHERE is_active)
)
SELECT tax_id,
       CASE WHEN tax_id IN (SELECT tax_id FROM client_directory) THEN 'inactive_client'
            WHEN tax_id IN (SELECT tax_id FROM clean_persons) THEN 'person_only'
            ELSE 'unknown' END AS status,
       any_value(holder_name ORDER BY as_of_date DESC, file_name, line_no) AS holder_name,
       min(as_of_date) AS first_date,
       max(as_of_date) AS last_date,
       count(DISTINCT instrument_code) FILTER (is_latest) AS instruments,
       (sum(coalesce(quantity, 0)) FILTER (is_latest))::DECIMAL(28, 8) AS quantity
FROM records
GROUP BY tax_id
