-- uses: holder_pairs, active_tax_ids
SELECT as_of_date, tax_id, active_client_id AS client_id, holder_name
FROM holder_pairs JOIN active_tax_ids USING (tax_id)
WHERE holder_pairs.client_id IS NULL
