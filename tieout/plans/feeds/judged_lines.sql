-- Every line but blanks, headers and trailers, with its trimmed cells and any reason to reject it.
-- uses: feed_lines
WITH split AS (
    SELECT *,
           [nullif(trim(cell, E' \t\r\n'), '') FOR cell IN string_split(line_text, ';')] AS cells,
           line_no = min(line_no) OVER (PARTITION BY feed, file_name) AS is_first,
           line_no = max(line_no) OVER (PARTITION BY feed, file_name) AS is_last
    FROM feed_lines
    WHERE trim(line_text, E' \t\r\n') <> ''
), body AS (
    SELECT *,
           CASE feed WHEN 'registry' THEN NULL WHEN 'holder' THEN cells[12] ELSE cells[14] END
               AS quantity_text
    FROM split
    WHERE as_of_date IS NULL
       OR NOT (is_first AND feed IN ('holder', 'registry') OR is_last AND feed = 'holder')
)
SELECT feed, file_name, line_no, line_text, participant, as_of_date, cells,
       CASE WHEN as_of_date IS NULL THEN 'bad_file_name'
            WHEN CASE feed WHEN 'holder' THEN len(cells) <> 21
                           WHEN 'registry' THEN len(cells) < 4
                           ELSE len(cells) < 14 END THEN 'field_count'
            WHEN NOT regexp_full_match(quantity_text, '-?[0-9]{1,15}([,.][0-9]{1,8})?')
                THEN 'bad_quantity'
       END AS reason,
       try_cast(replace(quantity_text, ',', '.') AS DECIMAL(28, 8)) AS quantity
FROM body
