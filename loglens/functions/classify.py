"""Size classes of a download."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.schema import LARGE, MEDIUM, SIZE_HIGH, SIZE_LOW, SMALL


def size_class(size: Column, low: int = SIZE_LOW, high: int = SIZE_HIGH, contiguous: bool = False) -> Column:
    """Label a size Small, Medium or Large.

    The default is the legacy report's rule, with both comparisons strict:
    Small below ``low``, Medium strictly between ``low`` and ``high``, and
    everything else Large, so exactly ``low``, exactly ``high`` and a null size
    are all Large.

    With ``contiguous=True`` the bounds are half-open: Small below ``low``,
    Medium from ``low`` up to ``high``, Large from ``high``, and null stays null.
    """
    if contiguous:
        return (
            F.when(size < low, SMALL)
            .when(size < high, MEDIUM)
            .when(size >= high, LARGE)
        )
    return F.when(size < low, SMALL).when((size > low) & (size < high), MEDIUM).otherwise(LARGE)


def size_bucket(size: Column) -> Column:
    """Power-of-ten bucket: the number of decimal digits of the size, with
    sizes below 1 in bucket 0 and null sizes null."""
    return F.when(size < 1, F.lit(0)).when(size.isNotNull(), F.length(size.cast("string")))
