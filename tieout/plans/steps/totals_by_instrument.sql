-- uses: custody_accounts, book_positions
SELECT coalesce(feed, 'book') AS source, instrument_code, as_of_date,
       sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS quantity
FROM (SELECT * FROM custody_accounts UNION ALL BY NAME SELECT * FROM book_positions)
WHERE instrument_code IS NOT NULL
GROUP BY ALL
