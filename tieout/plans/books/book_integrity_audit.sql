-- uses: clean_persons, typed_securities
WITH findings (rule, entity_id) AS (
    SELECT 'unknown_person', client_id FROM position_history
    WHERE client_id NOT IN (SELECT person_id FROM persons)
    UNION ALL
    SELECT 'null_quantity', client_id FROM position_history WHERE quantity IS NULL
    UNION ALL
    SELECT 'negative_quantity', client_id FROM position_history WHERE quantity < 0
    UNION ALL
    SELECT 'repeated_row', client_id
    FROM (SELECT * FROM position_history EXCEPT ALL SELECT DISTINCT * FROM position_history)
    UNION ALL
    SELECT 'unknown_security', security_id FROM position_history
    WHERE security_id NOT IN (SELECT security_id FROM securities)
    UNION ALL
    SELECT 'blank_code', security_id FROM typed_securities WHERE instrument_code IS NULL
    UNION ALL
    SELECT 'unknown_type', security_id FROM securities ANTI JOIN security_types USING (type_id)
    UNION ALL
    SELECT 'client_without_person', client_id FROM book_clients
    WHERE client_id NOT IN (SELECT person_id FROM persons)
    UNION ALL
    SELECT 'blank_tax_id', client_id FROM clean_persons WHERE tax_id IS NULL
    UNION ALL
    SELECT 'odd_tax_id', client_id FROM clean_persons
    WHERE NOT regexp_full_match(tax_id, '[0-9]{11}|[0-9]{14}')
    UNION ALL
    SELECT 'shared_tax_id', client_id FROM clean_persons WHERE tax_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY tax_id) > 1
)
SELECT rule, entity_id, count(*) AS row_count FROM findings GROUP BY ALL
