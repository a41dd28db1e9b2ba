-- Each security's description, cut before its last hyphen.
SELECT security_id,
       CASE WHEN regexp_matches(description, '(?s).-')
            THEN trim(regexp_extract(description, '(?s)^(.+)-', 1), E' \t\r\n')
            ELSE description END AS short_name
FROM securities
