"""The causal-network load: build the model tables and store them.

Tables are stored as Parquet under one location, each named after its
builder without the ``build_`` prefix. A table that already holds rows is
left untouched, so a rerun over the same inputs adds nothing. The two edge
tables are dealt into buckets, so that joining them needs no shuffle.

The regulons table can be reloaded (new programs from a new results file).
The new table is written aside and then takes the old one's place; the old one
stays beside it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators import network_build as nb
from regflow.plans.model import MODEL_TABLES, NetworkModel, read_model_table
from regflow.sources.buckets import BUCKETED_TABLES, plan_buckets, store_buckets
from regflow.sources.sinks import replace_table, store_if_empty


def build_all(raw: DataFrame, gene_ids: DataFrame) -> dict[str, DataFrame]:
    """Every model table as a lazy DataFrame, keyed by stored name."""
    model = NetworkModel(raw=raw, gene_ids=gene_ids)
    return {name: model.table(name) for name in MODEL_TABLES}


def stored_row_counts(spark: SparkSession, location: str, names=MODEL_TABLES) -> DataFrame:
    """``(table_name, rows)`` for each stored table, counted from the stored files."""
    parts = [
        read_model_table(spark, location, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long")
        )
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Lookup keys of the stored tables. Rows are sorted by them inside each written partition (a local
# sort, no shuffle), so each Parquet row group covers a narrow key range and a lookup by key skips
# the row groups whose min/max statistics exclude it.
STORE_SORT_KEYS = {
    "id_map": ("ensembl_id",),
    "mutations": ("mutation",),
    "genes": ("ensembl_id",),
    "regulators": ("regulator",),
    "regulons": ("regulon",),
    "regulon_genes": ("regulon", "ensembl_id"),
    "regulon_annotations": ("regulon", "kind"),
}


def _store_table(location: str, name: str, df: DataFrame) -> None:
    if name in BUCKETED_TABLES:
        store_buckets(df, location, name)
        return
    keys = STORE_SORT_KEYS.get(name)
    if keys:
        df = df.sortWithinPartitions(*keys)
    store_if_empty(df, f"{location}/{name}")


def load_causal_network(
    raw: DataFrame, gene_ids: DataFrame, location: str, concurrent_writes: int = len(MODEL_TABLES)
) -> DataFrame:
    """Store the nine model tables at ``location`` and return their stored row counts.

    Eight tables do not depend on each other, so up to ``concurrent_writes``
    of their write jobs run at once; Spark schedules their tasks side by side,
    which keeps a large cluster busy while the smaller tables are written. The
    gene table is then built from the stored membership and id map.
    """
    spark = raw.sparkSession
    plan_buckets(spark, location)
    tables = build_all(raw, gene_ids)
    first = {name: df for name, df in tables.items() if name != "genes"}
    with ThreadPoolExecutor(max_workers=max(1, int(concurrent_writes))) as pool:
        for done in [pool.submit(_store_table, location, name, df) for name, df in first.items()]:
            done.result()
    # The gene table comes from the stored membership and id map, not from the results again.
    genes = nb.genes_of_members(
        read_model_table(spark, location, "regulon_genes"), read_model_table(spark, location, "id_map")
    )
    _store_table(location, "genes", genes)
    names = nb.build_names(*(read_model_table(spark, location, name) for name in ("regulators", "mutations", "genes")))
    # Sorted over all files, so that a prefix is read from few row groups.
    store_if_empty(names.repartitionByRange("key", "name").sortWithinPartitions("key", "name"), f"{location}/names")
    return stored_row_counts(spark, location)


def update_programs(spark: SparkSession, location: str, raw: DataFrame) -> DataFrame:
    """Reload step: set stored regulons' programs from a new results table, in place of the stored table."""
    updated = nb.update_programs(read_model_table(spark, location, "regulons"), raw)
    replace_table(updated.sortWithinPartitions(*STORE_SORT_KEYS["regulons"]), f"{location}/regulons")
    return read_model_table(spark, location, "regulons")
