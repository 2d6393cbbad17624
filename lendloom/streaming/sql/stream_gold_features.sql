-- uses: gold_frozen_statistics
SELECT * FROM gold_frozen_statistics
