"""loglens: download-log analytics on Spark.

Reads raw package-download logs (CSV text lines and JSON staging records),
parses them into typed records with malformed lines set aside, and computes
per-country, per-date, per-package and per-client reports, as batch jobs,
incremental merges and Structured Streaming queries.
"""
