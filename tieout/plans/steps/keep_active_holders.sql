-- uses: holder_pairs, active_tax_ids
SELECT * FROM holder_pairs SEMI JOIN active_tax_ids USING (tax_id)
