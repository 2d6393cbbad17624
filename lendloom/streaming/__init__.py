"""Incremental updates to the data layers with Structured Streaming.

Late data is always accepted, so there are no watermarks and state is retained indefinitely. Use
the RocksDB state store, as ``build_session`` does. Each function starts and returns a query. By
default the query processes all available data and stops. Restarting it with the same directory
resumes from its checkpoint without losing or duplicating rows.
"""
