"""Lookup joins: enriching per-key results with a caller-supplied table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import BLANKS


def clean_lookup(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """Trim keys and values of blanks and profile each key.

    One row per distinct trimmed key: ``row_count`` rows, ``name_count``
    distinct non-null trimmed values, ``chosen_name`` the smallest of them in
    code-point order (null if none) and ``conflict`` when there are several.
    """
    k = F.btrim(F.col(key), F.lit(BLANKS))
    v = F.btrim(F.col(value), F.lit(BLANKS))
    return (
        lookup.select(k.alias(key), v.alias(value))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(value)).alias("name_count"),
            F.min(F.col(value)).alias("chosen_name"),
        )
        .withColumn("conflict", F.col("name_count") > 1)
    )


def unique_lookup(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """A lookup with exactly one row per trimmed key holding a non-null
    value: the smallest trimmed value. Keys whose values are all null are
    dropped, so a join against it can never multiply rows."""
    return (
        clean_lookup(lookup, key, value)
        .filter(F.col("chosen_name").isNotNull())
        .select(key, F.col("chosen_name").alias(value))
    )


def lookup_join(facts: DataFrame, lookup: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer, many-to-one join of ``facts`` with a unique-key ``lookup``.

    Misses keep their row with nulls. Spark broadcasts the lookup if its size
    in bytes is small, and shuffles both sides otherwise.
    """
    return facts.join(lookup, facts[left_key] == lookup[right_key], "left").drop(lookup[right_key])


# DuckDB statement computing ``clean_lookup`` over the ``country_names`` table.
COUNTRY_LOOKUP_CHECK_SQL = (
    "SELECT trim(country_code, ' ' || chr(9)) AS country_code, count(*) AS row_count, "
    "count(DISTINCT trim(country_name, ' ' || chr(9))) AS name_count, "
    "min(trim(country_name, ' ' || chr(9))) AS chosen_name, "
    "count(DISTINCT trim(country_name, ' ' || chr(9))) > 1 AS conflict FROM country_names GROUP BY 1"
)
