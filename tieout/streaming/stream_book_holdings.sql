SELECT as_of_date, client_id,
       count(*) AS lots,
       count(*) FILTER (posted_at::DATE > as_of_date) AS late_lots,
       count(*) FILTER (quantity IS NULL OR unit_price IS NULL) AS unvalued_lots,
       coalesce(sum(round(unit_price * quantity, 6)), 0)::DECIMAL(38, 6) AS notional,
       max(posted_at) AS last_posted_at
FROM position_history LEFT JOIN securities USING (security_id)
GROUP BY ALL
