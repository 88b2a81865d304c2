"""Exact row numbering that never funnels a group through one task.

``Window.partitionBy(k).orderBy(...)`` sends every row of a key to one task,
and a window with no partition sends the whole table there. Here rows are
range-partitioned on the grouping and ordering columns (so even one huge
group is spread over many partitions), sorted and stored once in the shared
folder. Parquet then tells each row's place in its file, and a small table of
``groups + files`` rows says how many rows of the group lie in earlier files.

The sorted rows are stored because Spark samples a range exchange's bounds:
computing it twice, once to count and once to number, can cut the partitions
at different rows. The stored files also survive lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.session import fresh_dir


def sorted_files(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Store ``df`` sorted over all files and read it back with ``_file_no`` and ``_row_no``.

    ``_file_no`` numbers the files in sort order (not without gaps) and
    ``_row_no`` the rows of a file from 0. Rows with equal keys may share
    several files, so one frequent key does not end in one task.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    spread = df.withColumn("_spread", F.monotonically_increasing_id())
    counts = [num_partitions] if num_partitions else []
    ranged = spread.repartitionByRange(*counts, *keys, F.col("_spread")).sortWithinPartitions(*keys, "_spread")
    location = fresh_dir(df.sparkSession, "sorted_rows")
    # One file a task, whatever the session's limit on a file's rows: a file is known by its task's number.
    ranged.drop("_spread").write.option("maxRecordsPerFile", 0).parquet(location)
    stored = df.sparkSession.read.schema(df.schema).parquet(location)
    return stored.withColumns({
        "_file_no": F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long"),
        "_row_no": F.col("_metadata.row_index"),
    })


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
    total_name: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based long ``name`` column numbering rows within each ``partition_by`` group.

    Rows are ordered by ``order_by`` (ties get distinct consecutive numbers in
    some order); NULL keys form a group of their own. If ``total_name`` is
    given, the group's row count is added too.
    """
    rows = sorted_files(df, [*partition_by, *order_by], num_partitions)
    counts = rows.groupBy(*partition_by, "_file_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_no").alias("_start")
    )
    group = Window.partitionBy(*partition_by)
    before = group.orderBy("_file_no").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_start")
    offsets = counts.select(
        *(F.col(c).alias(f"_group_{i}") for i, c in enumerate(partition_by)),
        F.col("_file_no").alias("_group_file"),
        shift.alias("_shift"),
        *([F.sum("_n").over(group).alias(total_name)] if total_name else []),
    )
    same = F.col("_file_no") == F.col("_group_file")
    for i, c in enumerate(partition_by):
        same &= F.col(c).eqNullSafe(F.col(f"_group_{i}"))
    numbered = rows.join(offsets, same).withColumn(name, F.col("_row_no") + F.col("_shift") + 1)
    return numbered.select(*df.columns, name, *([total_name] if total_name else []))
