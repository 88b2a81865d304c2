"""Incremental evidence load over arriving evidence lines.

Lines arrive as Parquet files of ``(file_name, line_no, line)`` in a folder;
each micro-batch is handled by ``foreachBatch``:

1. header lines (line 0) are appended to a ``headers`` table, once per file;
2. data lines whose file header is known are parsed with it; lines whose
   header has not arrived yet are appended to ``staged_lines`` (once each);
3. staged lines of files whose header arrived in this batch are parsed too;
4. the facts not yet stored are appended to the partitioned ``evidence`` table.

Headers and early lines are kept in folders by their file's name, so a batch
reads those of the files it touches, however many others wait.

Every store step is an anti-joined append, so a batch replayed after a stop
adds nothing; the stream's checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow import schemas
from regflow.operators import evidence as e
from regflow.plans.evidence_load import read_facts, read_or_empty, store_new_facts
from regflow.session import store_root
from regflow.sources.sinks import append_table

_LINES = "file_name string, line_no bigint, line string"
_KEPT = _LINES + ", file_key int"

#: Folders over which the kept lines are spread by their file's name.
FILE_KEYS = 256


def _file_key() -> Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(FILE_KEYS)).cast("int")


def _keep(lines: DataFrame, path: str) -> None:
    keyed = lines.select("file_name", "line_no", "line", _file_key().alias("file_key"))
    append_table(keyed.repartition("file_key"), path, ("file_key",))


def kept_lines(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """Kept lines of the ``files`` (file_name) only: the folders of all other files are not read."""
    keys = [row[0] for row in files.select(_file_key()).distinct().collect()]  # at most FILE_KEYS
    near = read_or_empty(spark, path, _KEPT).where(F.col("file_key").isin(keys)).drop("file_key")
    return near.join(files.select("file_name").distinct(), "file_name", "left_semi")


def stream_checkpoint_root(spark: SparkSession) -> str:
    """Stable folder for stream checkpoints: ``spark.checkpoint.dir`` if set, else under the store."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured.rstrip("/") if configured else store_root(spark) + "/_stream_checkpoints"
    return base


def process_batch(batch: DataFrame, location: str) -> None:
    """Handle one micro-batch of evidence lines."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        files = batch.select("file_name").distinct()
        arrived = batch.where(F.col("line_no") == 0).dropDuplicates(["file_name"])
        known = kept_lines(spark, f"{location}/headers", files)
        _keep(arrived.join(known.select("file_name"), on="file_name", how="left_anti"), f"{location}/headers")
        headers = kept_lines(spark, f"{location}/headers", files).dropDuplicates(["file_name"])

        data = batch.where(F.col("line_no") > 0)
        early = data.join(headers.select("file_name"), on="file_name", how="left_anti")
        staged = kept_lines(spark, f"{location}/staged_lines", early)
        _keep(early.join(staged.select("file_name", "line_no"), on=["file_name", "line_no"], how="left_anti"), f"{location}/staged_lines")

        # Early lines are read once more, when their file's header comes.
        revived = kept_lines(spark, f"{location}/staged_lines", arrived)
        body = data.join(headers.select("file_name"), on="file_name", how="left_semi").unionByName(revived)
        lines = headers.join(body.select("file_name").distinct(), on="file_name", how="left_semi").unionByName(body)
        facts = e.build_evidence(e.read_evidence_files(lines))
        store_new_facts(spark, location, facts)
    finally:
        batch.unpersist()


def stream_evidence_load(
    spark: SparkSession,
    source_dir: str,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every evidence-line file available under ``source_dir`` and return the stored facts.

    Restarting with the same ``checkpoint`` and ``location`` resumes where the
    previous run stopped, without losing or repeating facts.
    """
    reader = spark.readStream.schema(schemas.TEXT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, _epoch: process_batch(df, location))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_facts(spark, location)
