-- uses: silver_feature_store
SELECT customer_id, snapshot_date, occupation, if(income IS NULL, 1, 0) AS income_missing,
       coalesce(income, if(count(income) OVER job >= 30, quantile_disc(income, 0.5) OVER job, NULL),
                quantile_disc(income, 0.5) OVER ()) AS income_imputed,
       outstanding_debt / income_imputed AS debt_to_income
FROM (SELECT *, if(isfinite(annual_income) AND annual_income > 0, annual_income, NULL) AS income
      FROM silver_feature_store)
WINDOW job AS (PARTITION BY occupation)
