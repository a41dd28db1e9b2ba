SELECT * REPLACE (issue_date::DATE AS issue_date, maturity_date::DATE AS maturity_date)
FROM securities
