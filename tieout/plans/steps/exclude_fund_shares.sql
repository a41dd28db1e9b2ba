-- uses: read_holder_positions
SELECT * FROM read_holder_positions WHERE instrument_type IS DISTINCT FROM 'CFF'
