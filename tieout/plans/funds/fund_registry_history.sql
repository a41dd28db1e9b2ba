-- uses: read_fund_registry
WITH snapshots AS (
    SELECT *,
           dense_rank() OVER (ORDER BY as_of_date) - row_number() OVER (
               PARTITION BY tax_id, account, fund_name, fund_short_name ORDER BY as_of_date) AS run
    FROM read_fund_registry
    WHERE kept
), versions AS (
    SELECT tax_id, account, fund_name, fund_short_name, run,
           min(as_of_date) AS valid_from, max(as_of_date) AS last_date
    FROM snapshots
    GROUP BY ALL
)
SELECT tax_id,
       row_number() OVER (PARTITION BY tax_id ORDER BY valid_from) AS version,
       account, fund_name, fund_short_name, valid_from,
       (SELECT min(as_of_date) FROM snapshots WHERE as_of_date > last_date) AS valid_to
FROM versions
