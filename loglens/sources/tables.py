"""Readers for the input tables.

The inputs live as Parquet tables ``<base>/<name>.parquet``:

* ``log_lines`` — raw download log, one row per text line
  (``line_id, log_file, line_no, landed_at, value``);
* ``staging_lines`` — JSON records left in a staging folder by earlier runs
  (``rec_id, stage_path, value``);
* ``country_names`` — the caller's code → name lookup
  (``country_code, country_name``).

Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_lines")


def staging_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "staging_lines")


def country_names(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "country_names")
