"""Operators on DataFrames: line parsing (typed and raw dialects), JSON
staging reads, grouped aggregates and top-k, lookup joins."""
