-- The tax ids that have an active client, each with the lowest.
-- uses: client_directory
SELECT tax_id, min(client_id) AS active_client_id FROM client_directory WHERE is_active GROUP BY ALL
