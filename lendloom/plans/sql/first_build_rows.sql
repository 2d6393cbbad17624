-- uses: silver_feature_store(raw_attributes=bronze_attributes, raw_financials=bronze_financials, raw_clicks=bronze_clickstream, raw_loans=bronze_loan_daily, landed_lines=first_build_lines)
SELECT * FROM silver_feature_store
