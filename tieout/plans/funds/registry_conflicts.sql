-- uses: read_fund_registry
WITH pairs (as_of_date, kind, subject, counterpart, kept) AS (
    SELECT as_of_date, 'tax_id', tax_id, fund_short_name, kept FROM read_fund_registry
    UNION ALL
    SELECT as_of_date, 'short_name', fund_short_name, tax_id, kept FROM read_fund_registry
)
SELECT as_of_date, kind, subject,
       count(DISTINCT counterpart) AS alternatives,
       count(*) AS records,
       any_value(counterpart) FILTER (kept) AS chosen
FROM pairs
WHERE subject IS NOT NULL AND counterpart IS NOT NULL
GROUP BY ALL
HAVING alternatives > 1
