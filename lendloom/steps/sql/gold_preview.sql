-- uses: exact_gold
SELECT * FROM exact_gold
