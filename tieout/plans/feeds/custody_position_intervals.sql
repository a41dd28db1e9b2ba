-- uses: read_holder_positions
WITH calendar AS (
    SELECT *, lag(as_of_date) OVER dates AS day_before, lead(as_of_date) OVER dates AS day_after
    FROM (SELECT DISTINCT participant, as_of_date FROM read_holder_positions)
    WINDOW dates AS (PARTITION BY participant ORDER BY as_of_date)
), daily AS (
    SELECT participant, tax_id, instrument_code, as_of_date,
           sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS quantity
    FROM read_holder_positions
    WHERE tax_id IS NOT NULL AND instrument_code IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *,
           lag(as_of_date) OVER dates = day_before AND lag(quantity) OVER dates = quantity AS same
    FROM daily JOIN calendar USING (participant, as_of_date)
    WINDOW dates AS (PARTITION BY participant, tax_id, instrument_code ORDER BY as_of_date)
), periods AS (
    SELECT *, max(if(same, NULL, as_of_date)) OVER (
               PARTITION BY participant, tax_id, instrument_code ORDER BY as_of_date) AS valid_from
    FROM marked
)
SELECT participant, tax_id, instrument_code, valid_from,
       last(day_after ORDER BY as_of_date) AS valid_to, count(*) AS days, quantity
FROM periods
GROUP BY ALL
