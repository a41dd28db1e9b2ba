-- uses: read_holder_positions, custody_position_intervals
WITH days AS (
    SELECT unnest(generate_series(min(as_of_date), max(as_of_date), INTERVAL 1 DAY))::DATE
               AS lookup_date
    FROM read_holder_positions
    UNION SELECT DATE '2023-03-27'
), files AS (
    SELECT lookup_date, participant, max(as_of_date) AS file_date
    FROM days JOIN (SELECT DISTINCT participant, as_of_date FROM read_holder_positions)
        ON as_of_date <= lookup_date
    GROUP BY ALL
)
SELECT lookup_date, participant, tax_id, instrument_code, quantity, valid_from, file_date
FROM files JOIN custody_position_intervals USING (participant)
WHERE valid_from <= lookup_date AND (valid_to IS NULL OR valid_to > lookup_date)
