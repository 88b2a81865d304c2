"""Jobs over an input folder: each applies one operator to a whole table and returns its result in digest columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.llm import (
    class_ngrams, mixing, near_duplicates, packing, quality, secrets, sharding, threshold_search, token_alignment, token_files,
    vector_duplicates, vector_hashing,
)
from regflow.llm.tables import fold, shared_files, stored, word_count
from regflow.llm.token_ids import read_tokenizer


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def mix_inputs(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the mix reads of each document, stored, and each source's size and target."""
    measured = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    # One row per source.
    sources = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sources.withColumn("weight", F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (place - 1) % 3 + 1))
    total = F.sum("source_size").over(Window.partitionBy()) * 1.5
    targets = stored(mixing.share_out(
        weighted.withColumn("total", total), F.col("total"), F.col("weight"), F.col("source_size") * 2, "target"
    ).select("source", "source_size", "target"), "mix_targets")
    return measured.withColumn("preference", mixing.length_preference(F.col("size"))), targets


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to 150% of their words, with sources weighing 5, 2, 1 in turn and no document used over twice.

    Sources weigh by their place in code-point order, NULL last. Returns each
    document's size in words, its source's size and target, and the words
    that the mix takes of it, repeats counted.
    """
    documents, targets = mix_inputs(_read(spark, data_dir, "documents", "doc_id", "source", "text"))
    mixed = mixing.with_copies(documents, mixing.plan_mix(documents, targets))
    return mixing.join_source(mixed, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 8 shards by doc_id, with each document's shard if there were 9.

    Size is the text's UTF-8 bytes plus 1.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = _read(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.assign_shards(documents, "doc_id", 8, order_by=("text_crc32",))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), 9).alias("grown_shard"),
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_tokens_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids, each document ended by id 2, to binary files and digest what the files hold."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text")
    path = shared_files(documents, "token_files")
    token_files.write_token_files(documents, path, read_tokenizer(tokenizer or tokenizer_file()), end_id=2)
    return token_files.token_positions(token_files.read_token_files(spark, path))


def pack_documents_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents, each ended by id 0, into sequences of at most 2,048 tokens, and digest each piece's ids."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text")
    packed = packing.pack_documents(documents, read_tokenizer(tokenizer or tokenizer_file()), capacity=2048, end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


#: Documents that score lower count as bad.
GOOD_FROM = 0.3


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents' quality with a model learnt from the labels of four doc_id folds in five."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text")
    held_out = fold(F.col("doc_id")) == 0
    model = quality.learn_quality(documents, _read(spark, data_dir, "labels", "doc_id", "quality"), ~held_out)
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def scan_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in all documents: counts by kind, and the spans as kind:start:end in code points."""
    found = secrets.scan_secrets(_read(spark, data_dir, "documents", "doc_id", "text"))
    base = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("secrets", lambda s: s["kind"].isin(*base))
    return found.select(
        "doc_id", *map(count, base), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def group_near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose 5-word shingle sets are similar to 85% or more; the smallest doc_id of a group is kept."""
    groups = near_duplicates.near_duplicate_groups(_read(spark, data_dir, "documents", "doc_id", "text"), percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 largest integer inner products of every hundredth vector with all others."""
    return threshold_search.top_inner_products(_read(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 100 == 0)


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine that hashing finds for every fiftieth vector."""
    return vector_hashing.nearest_by_cosine(_read(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def score_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based bigram model learnt from four doc_id folds in five."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text")
    held_out = fold(F.col("doc_id")) == 1
    return class_ngrams.score_with_classes(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def align_tokenizers_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level and a SentencePiece tokenizer over all documents, and digest each document's groups."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text")
    with open(piece_model or tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = token_alignment.align_documents(documents, read_tokenizer(tokenizer or tokenizer_file()), model, digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def group_near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all vectors with a cosine of 0.9 or more; the smallest vec_id of a group is kept."""
    groups = vector_duplicates.near_duplicate_vectors(_read(spark, data_dir, "embeddings", "vec_id", "embedding"), cosine=0.9)
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
