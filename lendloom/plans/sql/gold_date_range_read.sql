-- uses: exact_gold
SELECT * FROM exact_gold WHERE snapshot_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
