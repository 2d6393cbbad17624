-- uses: clean_financials
SELECT customer_id, snapshot_date, credit_utilization_ratio,
       if(credit_utilization_ratio > quantile_disc(credit_utilization_ratio, 0.9) OVER (), 1, 0) AS high_utilization
FROM clean_financials
