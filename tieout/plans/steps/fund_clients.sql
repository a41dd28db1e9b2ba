-- uses: client_directory
SELECT client_id, tax_id FROM client_directory WHERE is_fund
