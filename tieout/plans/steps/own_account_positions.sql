-- uses: read_omnibus_positions
SELECT *
FROM read_omnibus_positions
WHERE account = participant || '003' AND instrument_type IS DISTINCT FROM 'CFF'
