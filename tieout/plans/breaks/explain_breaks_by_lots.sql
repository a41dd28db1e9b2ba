-- Tries every choice of up to three lots.
-- uses: reconcile_holders, judged_lots
WITH surpluses AS MATERIALIZED (
    SELECT as_of_date, tax_id, instrument_code, -diff AS surplus, row_number() OVER () AS id
    FROM reconcile_holders
    WHERE diff < 0
), lots AS MATERIALIZED (
    SELECT id, surplus, quantity, row_number() OVER (ORDER BY quantity DESC) AS place
    FROM surpluses JOIN judged_lots USING (as_of_date, tax_id, instrument_code)
    WHERE outcome = 'in_scope' AND quantity > 0
), choices (id, lots_needed, largest_lot) AS (
    SELECT id, 1, quantity FROM lots WHERE quantity = surplus
    UNION ALL
    SELECT a.id, 2, a.quantity
    FROM lots AS a JOIN lots AS b ON a.id = b.id AND a.place < b.place
    WHERE a.surplus - a.quantity = b.quantity
    UNION ALL
    SELECT a.id, 3, a.quantity
    FROM lots AS a
    JOIN lots AS b ON a.id = b.id AND a.place < b.place
    JOIN lots AS c ON b.id = c.id AND b.place < c.place
    WHERE a.surplus - a.quantity - b.quantity = c.quantity
), best AS (
    SELECT DISTINCT ON (id) * FROM choices ORDER BY id, lots_needed, largest_lot DESC
)
SELECT as_of_date, tax_id, instrument_code, surplus,
       (SELECT count(*) FROM lots WHERE lots.id = surpluses.id) AS lot_count,
       lots_needed, largest_lot
FROM surpluses LEFT JOIN best USING (id)
