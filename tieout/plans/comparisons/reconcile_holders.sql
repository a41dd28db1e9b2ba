-- uses: holder_sides, live_instruments
SELECT *, (coalesce(custody_qty, 0) - coalesce(book_qty, 0))::DECIMAL(28, 8) AS diff
FROM holder_sides
WHERE instrument_code NOT IN (
    SELECT instrument_code FROM live_instruments WHERE instrument_type = 'CFF'
)
