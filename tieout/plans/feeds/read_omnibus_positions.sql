-- uses: account_records
SELECT * EXCLUDE (feed, fund_short_name) FROM account_records WHERE feed = 'omnibus'
