SELECT file_name, line_no, string_split(line_text, ';')[14] AS field,
       regexp_full_match(field, '[ \t\r\n]*(-?[0-9]{1,15}([,.][0-9]{1,8})?)?[ \t\r\n]*')
           AS readable,
       if(readable, try_cast(replace(field, ',', '.') AS DECIMAL(28, 8)), NULL) AS quantity
FROM omnibus_lines
