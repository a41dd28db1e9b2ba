-- The rows of all five reports on every date, in the columns that identify them.
-- uses: fund_breaks, managed_breaks, own_account_report, missing_at_custodian, missing_in_book
SELECT report, as_of_date, instrument_code, client_id, security_id, account, quantity
FROM (
    SELECT 'fund_breaks' AS report, *, diff AS quantity FROM fund_breaks
    UNION ALL BY NAME
    SELECT 'managed_breaks' AS report, *, diff AS quantity FROM managed_breaks
    UNION ALL BY NAME
    SELECT 'own_account_report' AS report, * FROM own_account_report
    UNION ALL BY NAME
    SELECT 'missing_at_custodian' AS report, *, book_qty AS quantity FROM missing_at_custodian
    UNION ALL BY NAME
    SELECT 'missing_in_book' AS report, * FROM missing_in_book
)
