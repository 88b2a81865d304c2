"""Turn a table of documents into packed training sequences.

Documents of low quality go, one of each group of near-duplicates stays,
secrets are replaced by a mark, sources are mixed to their target weights,
and the token sequences are packed. Each stage takes (spark, docs, data_dir)
and returns a DataFrame, written as Parquet and read again by the next.

The columns of ``documents`` are kept throughout, extra ones included; the
last stage returns the token ids of each piece of a document and where they
lie in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm import jobs, mixing, near_duplicates, packing, quality, secrets
from regflow.llm.tables import stored, word_count
from regflow.llm.token_ids import read_tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn quality from ``labels`` and drop the documents that the classifier rejects."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = quality.learn_quality(docs, labels, F.lit(True))
    scored = quality.score_quality(docs.withColumnRenamed("score", "_score") if "score" in docs.columns else docs, model)
    kept = scored.where(F.col("score") >= jobs.GOOD_FROM).drop("score")
    return kept.withColumnRenamed("_score", "score").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group with 80% of 5-word shingles in common."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    clean = secrets.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target words."""
    measured, targets = jobs.mix_inputs(docs)
    plan = mixing.plan_mix(measured, targets)
    extra = {"size": word_count(F.col("text"))}
    own = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", "text").withColumns(extra).drop("text")
    mixed = mixing.with_copies(own.withColumn("preference", mixing.length_preference(F.col("size"))), plan)
    repeated = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs, read_tokenizer(jobs.tokenizer_file()))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
