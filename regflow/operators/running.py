"""Running sums and minima over all rows of a table in one global order.

A window without a partition would send the whole table to one task. The rows
are stored sorted instead, each file runs by itself, and a table of one row per
file says what the earlier files add.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.operators.ranking import sorted_files


def _running(
    df: DataFrame, order_by: Sequence[Column | str], values: dict[str, Column],
    combine: Callable[[Column | str], Column], merge: Callable[[Column, Column], Column],
) -> DataFrame:
    rows = sorted_files(df, order_by)
    in_file = Window.partitionBy("_file_no").orderBy("_row_no")
    earlier_files = Window.orderBy("_file_no").rowsBetween(Window.unboundedPreceding, -1)
    per_file = rows.groupBy("_file_no").agg(*(combine(value).alias(name) for name, value in values.items()))
    before = per_file.select(
        F.col("_file_no").alias("_file"), *(combine(name).over(earlier_files).alias(f"_before_{name}") for name in values)
    )
    run = rows.withColumns({name: combine(value).over(in_file) for name, value in values.items()})
    return run.join(before, F.col("_file_no") == F.col("_file")).select(
        *df.columns, *(merge(F.col(f"_before_{name}"), F.col(name)).alias(name) for name in values)
    )


def running_sum(df: DataFrame, order_by: Sequence[Column | str], **values: Column) -> DataFrame:
    """Add each named column's sum over the row and all rows before it."""
    return _running(df, order_by, values, F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + own)


def running_min(df: DataFrame, order_by: Sequence[Column | str], **values: Column) -> DataFrame:
    """Add each named column's minimum over the row and all rows before it."""
    return _running(df, order_by, values, F.min, F.least)
