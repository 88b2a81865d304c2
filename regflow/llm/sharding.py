"""Deal rows into shards by jump consistent hashing.

A row starts in shard 0 and jumps forward: from shard ``b``, a random number
drawn from the row's key and ``b`` says which later shard count would move it
next, and to which shard. The shard reached below the wanted count is the
row's. So a key and the shard count decide alone, no table of shards is kept,
and one more shard takes 1 / (n + 1) of the rows, all of them into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.operators.ranking import number_rows

# A row jumps about ln(shards) times; more than this many jumps are followed by the longer loop.
_USUAL_JUMPS = 64


def shard_of(key: Column, shards: int) -> Column:
    """Shard of ``key``, from 0 to ``shards`` - 1. Rows with a NULL key share one shard."""
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")

    def jump(state: Column, _: Column) -> Column:
        here = state["next"]
        draw = F.shiftrightunsigned(F.xxhash64(key, here), 33) + 1  # 1 to 2^31
        there = F.floor((here + 1) * F.lit(float(1 << 31)) / draw)
        return F.when(here < shards, F.struct(here.alias("shard"), there.alias("next"))).otherwise(state)

    def jumps(most: int) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump)

    usual = jumps(min(shards, _USUAL_JUMPS))
    if shards <= _USUAL_JUMPS:
        return usual["shard"].cast("int")
    return F.when(usual["next"] >= shards, usual["shard"]).otherwise(jumps(shards)["shard"]).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, order_by: tuple[str, ...] = ()) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, numbered from 0 without gaps in order of the key.

    ``order_by`` orders rows of equal keys. Columns of ``rows`` named
    ``shard`` or ``slot`` are replaced; an empty table stays empty.
    """
    placed = rows.drop("slot").withColumn("shard", shard_of(F.col(key), shards))
    numbered = number_rows(placed, [key, *order_by], partition_by=["shard"], name="slot")
    return numbered.withColumn("slot", F.col("slot") - 1)
