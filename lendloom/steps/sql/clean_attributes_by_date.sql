-- uses: clean_attributes
SELECT * FROM clean_attributes
