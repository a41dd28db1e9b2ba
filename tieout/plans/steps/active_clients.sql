-- uses: client_directory
SELECT client_id, client_name, tax_id FROM client_directory WHERE is_active
