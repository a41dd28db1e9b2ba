-- The holder feed's breaks per client, without funds but still with fund shares.
-- uses: reconcile_managed, holder_dimension, client_directory
SELECT *
FROM reconcile_managed
LEFT JOIN holder_dimension USING (as_of_date, tax_id)
ANTI JOIN (SELECT client_id FROM client_directory WHERE is_fund) USING (client_id)
WHERE diff <> 0
