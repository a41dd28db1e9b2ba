-- uses: read_omnibus_positions
SELECT * EXCLUDE (file_name, line_no, participant) FROM read_omnibus_positions
