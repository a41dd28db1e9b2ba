-- uses: read_holder_positions, clean_persons, folded_names
WITH custody AS (
    SELECT tax_id, folded AS custody_name, count(*) AS line_count
    FROM read_holder_positions JOIN folded_names USING (holder_name)
    GROUP BY ALL
)
SELECT client_id AS person_id, custody_name, tax_id, folded AS book_name,
       levenshtein(custody_name, folded)::INTEGER AS distance, line_count
FROM clean_persons JOIN folded_names USING (holder_name) JOIN custody USING (tax_id)
WHERE custody_name <> folded
