-- uses: own_account_report
WITH parked AS (
    SELECT account, instrument_code, as_of_date,
           sum(quantity)::DECIMAL(28, 8) AS balance,
           as_of_date - if(isodow(as_of_date) = 1, 3, 1) = lag(as_of_date) OVER (
               PARTITION BY account, instrument_code ORDER BY as_of_date) AS follows
    FROM own_account_report
    WHERE instrument_code IS NOT NULL AND isodow(as_of_date) <= 5
    GROUP BY account, instrument_code, as_of_date
    HAVING sum(quantity) > 0
), runs AS (
    SELECT *, max(if(follows, NULL, as_of_date)) OVER (
               PARTITION BY account, instrument_code ORDER BY as_of_date) AS start_date
    FROM parked
)
SELECT account, instrument_code, start_date,
       list(as_of_date ORDER BY as_of_date)[3] AS alert_date,
       max(as_of_date) AS last_date,
       count(*) AS days,
       arg_max(balance, as_of_date) AS last_quantity
FROM runs
GROUP BY ALL
HAVING count(*) >= 3
