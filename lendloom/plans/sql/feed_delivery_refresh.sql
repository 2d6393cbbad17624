-- uses: exact_gold_from_feeds(fit_rows=first_build_rows)
SELECT * FROM exact_gold_from_feeds
