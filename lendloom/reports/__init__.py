"""Loan portfolio reports.

Loan rows are first aggregated to one row per month and loan or customer, which removes duplicates
and bounds window size by the number of months. Unpartitioned windows run only on aggregated data.
"""
