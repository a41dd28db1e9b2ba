SELECT file_name, line_no, string_split(line_text, ';')[10] AS field,
       CASE WHEN regexp_full_match(field, '[ \t\r\n]*[0-9]{8}[ \t\r\n]*')
                 AND trim(field, E' \t\r\n') >= '0001'
            THEN try_strptime(trim(field, E' \t\r\n'), '%Y%m%d')::DATE END AS maturity_date,
       strftime(maturity_date, '%Y-%m-%d') AS with_hyphens,
       strftime(maturity_date, '%Y/%m/%d') AS with_slashes
FROM omnibus_lines
