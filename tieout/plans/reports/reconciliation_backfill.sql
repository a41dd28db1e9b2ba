-- uses: feed_lines, report_digest
WITH expected AS (
    SELECT as_of_date,
           unnest(['fund_breaks', 'managed_breaks', 'own_account_report', 'missing_at_custodian',
                   'missing_in_book']) AS report
    FROM feed_lines
    WHERE as_of_date IS NOT NULL
    GROUP BY as_of_date
    HAVING count(DISTINCT feed) = 4
)
SELECT as_of_date, report,
       count(report_digest.report) AS row_count,
       count(DISTINCT instrument_code) AS instruments,
       coalesce(sum(quantity), 0)::DECIMAL(28, 8) AS total_quantity
FROM expected LEFT JOIN report_digest USING (as_of_date, report)
GROUP BY ALL
