-- The custody side per instrument, with the rank by which omnibus records precede fund records.
-- uses: account_records
SELECT *, (feed = 'fund')::INTEGER AS source_rank
FROM account_records
WHERE feed = 'omnibus' OR instrument_type IS DISTINCT FROM 'CFF'
