-- uses: exact_gold(fit_rows=earlier_rows)
SELECT * FROM exact_gold WHERE snapshot_date >= DATE '2024-07-01'
