-- uses: gold_frozen_statistics(feature_rows=silver_incremental_refresh)
SELECT * FROM gold_frozen_statistics
