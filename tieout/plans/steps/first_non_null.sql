-- uses: custody_names
SELECT tax_id, as_of_date, holder_name FROM custody_names WHERE tax_id IS NOT NULL
