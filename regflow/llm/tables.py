"""Small steps that several operators share: stored intermediate tables, word counts and folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.session import fresh_dir

#: A word is a run of characters other than blank and the five control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back: computed once, safe from lost executors."""
    location = fresh_dir(df.sparkSession, name)
    df.write.parquet(location, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def shared_files(df: DataFrame, name: str) -> str:
    """A new folder for files that outlive one job step."""
    return fresh_dir(df.sparkSession, name)


def fold(key: Column, folds: int = 5) -> Column:
    """A row's fold from 0 to ``folds`` - 1, fixed by its key's text; -1 for a NULL key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(-1))
