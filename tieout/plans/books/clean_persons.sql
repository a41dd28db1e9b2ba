-- Every person, with a trimmed name and a normalised tax id.
SELECT person_id AS client_id,
       nullif(trim(person_name, E' \t\r\n'), '') AS holder_name,
       nullif(trim(translate(tax_id, '.,-/', ''), E' \t\r\n'), '') AS tax_id
FROM persons
