-- uses: clean_financials
SELECT customer_id, snapshot_date, credit_history_age,
       CASE WHEN credit_history_age <= q[1] THEN 0 WHEN credit_history_age <= q[2] THEN 1
            WHEN credit_history_age <= q[3] THEN 2 ELSE 3 END AS hist_bucket
FROM (SELECT *, quantile_disc(credit_history_age, [0.25, 0.5, 0.75]) OVER () AS q FROM clean_financials)
