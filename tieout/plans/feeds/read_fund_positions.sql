-- uses: account_records
SELECT * EXCLUDE (feed) FROM account_records WHERE feed = 'fund'
