-- The lines of all four feeds. as_of_date is null unless the file is well named.
SELECT *,
       left(file_name, 5) AS participant,
       CASE WHEN regexp_full_match(left(file_name, 13), '[0-9]{5}_[0-9]{6}_')
                 AND substr(file_name, 14) = ending
            THEN try_strptime('20' || substr(file_name, 7, 6), '%Y%m%d')::DATE
       END AS as_of_date
FROM (
    SELECT 'omnibus' AS feed, 'POSITIONS.TXT' AS ending, * FROM omnibus_lines
    UNION ALL SELECT 'fund', 'POSITIONS.TXT', * FROM fund_lines
    UNION ALL SELECT 'holder', 'HOLDERS.TXT', * FROM holder_lines
    UNION ALL SELECT 'registry', 'REGISTRY.TXT', * FROM registry_lines
)
