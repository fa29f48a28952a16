"""An optimization fence for multi-step row parsers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, inputs: Sequence[str] = ()) -> DataFrame:
    """Keep each column of ``df`` computed once per row.

    A later filter on a derived column would otherwise be pushed below the
    projections that define it, with every column reference replaced by its
    full defining expression, so a parse (regular expressions, JSON) could run
    many times per row. Passing each row through a one-element ``inline``
    stops that: filters above it see plain columns. ``inputs`` are columns that
    come unchanged from the source. They go around it, so that filters on them
    reach the scan.
    """
    derived = [F.col(c) for c in df.columns if c not in inputs]
    return df.select(*inputs, F.inline(F.array(F.struct(*derived))))
