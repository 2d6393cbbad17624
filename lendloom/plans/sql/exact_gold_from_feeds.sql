-- uses: exact_gold(raw_attributes=bronze_attributes, raw_financials=bronze_financials, raw_clicks=bronze_clickstream, raw_loans=bronze_loan_daily)
SELECT * FROM exact_gold
