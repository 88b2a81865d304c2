"""Writers for stored tables and exports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_exists_with_rows(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table is stored at ``path`` and holds at least one row."""
    try:
        return spark.read.parquet(path).limit(1).count() > 0
    except AnalysisException:
        return False


def store_if_empty(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Store ``df`` at ``path`` unless a table with rows is already there.

    Returns True when it wrote. An existing empty table is appended to, so no
    file is ever removed.
    """
    spark = df.sparkSession
    if table_exists_with_rows(spark, path):
        return False
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _finish_replacement(fs, place) -> None:
    """Put a completely written new table in place if an earlier run stopped between the two moves."""
    if not fs.exists(place):
        for status in fs.globStatus(place.suffix("__new_*")) or []:
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                fs.rename(status.getPath(), place)
                return


def replace_table(df: DataFrame, path: str) -> str:
    """Store ``df`` as the table at ``path``; the table that was there moves beside it, to the folder returned.

    ``df`` may read the old table. It is written aside first, so the table at
    ``path`` is always a whole one, and a plain read of the folder gives its rows only.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    _finish_replacement(fs, place)
    name = uuid.uuid4().hex
    new, old = place.suffix(f"__new_{name}"), place.suffix(f"__old_{name}")
    df.write.parquet(new.toString())
    if fs.exists(place) and not fs.rename(place, old):
        raise OSError(f"cannot move the table at {path}")
    if not fs.rename(new, place):
        raise OSError(f"cannot put the new table at {path}; it is stored at {new.toString()}")
    spark.catalog.refreshByPath(path)
    return old.toString()


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines with every field present, NULLs written as ``null``."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
