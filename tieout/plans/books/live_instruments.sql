-- uses: typed_securities
SELECT security_id, instrument_code, instrument_type, description, issue_date, maturity_date
FROM typed_securities
WHERE maturity_date > DATE '2023-03-27'
  AND instrument_code IS NOT NULL
  AND instrument_type NOT ILIKE '%LFT%'
  AND instrument_type NOT ILIKE '%NTN%'
  AND instrument_type NOT ILIKE '%LTN%'
