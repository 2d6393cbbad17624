-- uses: clean_financials(raw_financials=financials_without_underscores)
SELECT * FROM clean_financials
