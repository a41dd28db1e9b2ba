-- uses: clean_persons
SELECT person_id, persons.tax_id, clean_persons.tax_id AS compared
FROM persons JOIN clean_persons ON client_id = person_id
