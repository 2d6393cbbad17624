"""Supplementary and historical features that are not part of the gold table.

Window functions here are partitioned by customer and run on data already aggregated to one row per
customer and day or month, so partition size is bounded by the date range even for skewed customers.
"""
