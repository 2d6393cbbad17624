-- uses: click_values
SELECT DISTINCT * FROM click_values
