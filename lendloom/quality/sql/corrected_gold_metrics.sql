-- uses: gold_observed_metrics(raw_financials=financials_upsert)
SELECT * FROM gold_observed_metrics
