"""Literature evidence: parse evidence files, build distinct facts, ids and indexes.

Evidence arrives as tab-separated files, one family per relation and one
file per tier, with the columns in any order. Each file is parsed by its own
header: the header row (line 0) is joined to the file's lines on
``file_name``. The header side is one row per file, so adaptive execution
broadcasts it, and a file with very many lines never becomes a skewed join key.

A fact is (relation, hr, left_name, right_name, pmid). A line yields the
distinct product of its left names, right names and article ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.functions.text import strip_quotes, strip_ws, tokens
from regflow.operators.ranking import number_rows, sorted_files

SINGLE, LIST, QUOTED = "single", "list", "quoted"


@dataclass(frozen=True)
class Relation:
    name: str
    stem: str
    left_header: str
    left_kind: str
    left_form: str
    right_header: str
    right_kind: str
    right_form: str


# The six evidence file families: file stem, the header and cell form of each side, and entity kinds.
RELATIONS = (
    Relation("cancer_mutation", "Mut_Cancer_HR", "Disease", "cancer", QUOTED, "Mutation", "mutation", SINGLE),
    Relation("disease_mutation", "Mut_MM_HR", "Disease", "disease", QUOTED, "Mutation", "mutation", LIST),
    Relation("disease_regulator", "Regulator_MM_HR", "Disease", "disease", QUOTED, "Regulator", "regulator", SINGLE),
    Relation("disease_regulon", "Regulon_MM_HR", "Disease", "disease", QUOTED, "Regulon", "regulon", SINGLE),
    Relation("mutation_regulator", "Mut_Regulators_Raw_HR", "Mutation", "mutation", SINGLE, "Regulator", "regulator", LIST),
    Relation("mutation_drug", "Mut_Drugs_Raw_HR", "Mutation", "mutation", SINGLE, "Drugs", "drug", QUOTED),
)
BY_NAME = {r.name: r for r in RELATIONS}

# Plural header names read when the singular one is absent.
HEADER_FALLBACKS = {"Mutation": "Mutations", "Regulator": "Regulators"}

ENTITY_KINDS = ("cancer", "mutation", "disease", "regulator", "regulon", "drug")

FACT_COLUMNS = ("relation", "hr", "left_name", "right_name", "pmid")


def _case(by: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = F.when(by == key, F.lit(value)) if expr is None else expr.when(by == key, F.lit(value))
    return expr


def file_relations(file_name: Column) -> tuple[Column, Column]:
    """Relation and tier of an evidence file from its name ``.../<Stem>_<tier>.<ext>``."""
    base = F.regexp_extract(file_name, r"([^/]+)_([0-9]+)\.[^./]*$", 1)
    tier = F.regexp_extract(file_name, r"([^/]+)_([0-9]+)\.[^./]*$", 2)
    relation = _case(base, {r.stem: r.name for r in RELATIONS})
    return relation, F.when(tier != "", tier.try_cast("int"))


def _position(cells: Column, name: Column) -> Column:
    return F.array_position(cells, name).cast("int")


def _read_lines(lines: DataFrame) -> DataFrame:
    """Every line after line 0: whether it has a tab, and its cells; without an evidence file's header all cells are NULL."""
    relation, tier = file_relations(F.col("file_name"))
    headers = (
        lines.where(F.col("line_no") == 0)
        .select("file_name", F.transform(F.split("line", "\t", -1), lambda c: strip_ws(c)).alias("hcells"))
        .dropDuplicates(["file_name"])
        .withColumn("relation", relation)
        .withColumn("hr", tier)
        .where(F.col("relation").isNotNull())
    )
    rel = F.col("relation")
    left_header = _case(rel, {r.name: r.left_header for r in RELATIONS})
    right_header = _case(rel, {r.name: r.right_header for r in RELATIONS})
    right_fallback = _case(rel, {r.name: HEADER_FALLBACKS.get(r.right_header, r.right_header) for r in RELATIONS})
    right_primary = _position(F.col("hcells"), right_header)
    positions = headers.select(
        "file_name",
        "relation",
        "hr",
        _position(F.col("hcells"), left_header).alias("left_pos"),
        F.when(right_primary > 0, right_primary).otherwise(_position(F.col("hcells"), right_fallback)).alias("right_pos"),
        _position(F.col("hcells"), F.lit("PMIDs")).alias("pmids_pos"),
    )
    body = lines.where(F.col("line_no") > 0).select(
        "file_name", "line_no", F.col("line").contains("\t").alias("has_tab"), F.split("line", "\t", -1).alias("cells")
    )
    joined = body.join(positions, on="file_name", how="left")

    def cell(pos: str) -> Column:
        return F.when(F.col(pos) > 0, F.get(F.col("cells"), F.col(pos) - 1))

    return joined.select(
        "file_name",
        F.col("line_no").cast("long"),
        "relation",
        F.col("hr").cast("int"),
        cell("left_pos").alias("left_cell"),
        cell("right_pos").alias("right_cell"),
        cell("pmids_pos").alias("pmids_cell"),
        "has_tab",
    )


def read_evidence_files(lines: DataFrame) -> DataFrame:
    """Cells of every evidence data line, found by its own file's header.

    One row per line after line 0 that contains a tab, repeated lines kept,
    with ``left_cell``, ``right_cell`` and ``pmids_cell`` as written (NULL when
    the header lacks the column or the line is short).
    """
    return _read_lines(lines).where(F.col("has_tab") & F.col("relation").isNotNull()).drop("has_tab")


def _side_tokens(cell: Column, form_by_relation: dict[str, str]) -> Column:
    rel = F.col("relation")
    forms = {
        SINGLE: F.filter(F.array(strip_ws(cell)), lambda t: t.isNotNull() & (F.length(t) > 0)),
        LIST: tokens(cell, " or ", trim=True),
        QUOTED: tokens(strip_quotes(cell), " or ", trim=False),
    }
    expr = None
    for name, form in form_by_relation.items():
        expr = F.when(rel == name, forms[form]) if expr is None else expr.when(rel == name, forms[form])
    return F.array_distinct(expr)


def _tokenised(parsed: DataFrame, *keep: str) -> DataFrame:
    rel = F.col("relation")
    pmid_cell = F.when(rel == "mutation_drug", F.replace(F.col("pmids_cell"), F.lit("']"), F.lit(""))).otherwise(
        F.col("pmids_cell")
    )
    return parsed.select(
        "file_name",
        "line_no",
        "relation",
        "hr",
        _side_tokens(F.col("left_cell"), {r.name: r.left_form for r in RELATIONS}).alias("lefts"),
        _side_tokens(F.col("right_cell"), {r.name: r.right_form for r in RELATIONS}).alias("rights"),
        F.array_distinct(tokens(pmid_cell, r"\|", trim=True)).alias("pmids"),
        *keep,
    )


def build_evidence(parsed: DataFrame) -> DataFrame:
    """Distinct facts from parsed lines: left names x right names x article ids of each line."""
    tok = _tokenised(parsed)
    facts = (
        tok.select("relation", "hr", F.explode("lefts").alias("left_name"), "rights", "pmids")
        .select("relation", "hr", "left_name", F.explode("rights").alias("right_name"), "pmids")
        .select("relation", "hr", "left_name", "right_name", F.explode("pmids").alias("pmid"))
    )
    return facts.distinct()


def reject_evidence_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 0 that yield no fact, with the first reason that applies.

    Reasons: ``no_tab`` (blank lines included), ``no_left``, ``no_right``,
    ``no_pmid``. A line of a file whose name or header is not an evidence
    file's has no left cell to read, so it is ``no_left`` (or ``no_tab``).
    """
    def missing(names: str) -> Column:
        return F.coalesce(F.size(names), F.lit(0)) <= 0

    reason = (
        F.when(~F.col("has_tab"), "no_tab")
        .when(missing("lefts"), "no_left")
        .when(missing("rights"), "no_right")
        .when(missing("pmids"), "no_pmid")
    )
    rejected = _tokenised(_read_lines(lines), "has_tab").select("file_name", "line_no", reason.alias("reason"))
    return rejected.where(F.col("reason").isNotNull()).distinct()


def new_evidence(stored: DataFrame, batch_facts: DataFrame) -> DataFrame:
    """Facts of a batch that are not stored yet, compared in all five columns.

    Only the stored (relation, tier) groups the batch touches can hold its
    facts. The stored side is first semi-joined with those keys (at most one
    row per relation and tier, so the key list is broadcast); on the stored
    table, which is partitioned by relation and tier, Spark then prunes the
    other partitions at run time instead of shuffling the whole table.
    """
    batch = batch_facts.select(*FACT_COLUMNS).distinct()
    touched = F.broadcast(batch.select("relation", "hr").distinct())
    relevant = stored.select(*FACT_COLUMNS).join(touched, on=["relation", "hr"], how="left_semi")
    return batch.join(relevant, on=list(FACT_COLUMNS), how="left_anti")


def entity_names(facts: DataFrame) -> DataFrame:
    """``(kind, name)`` of both sides of every fact, each pair once."""
    rel = F.col("relation")
    left_kind = _case(rel, {r.name: r.left_kind for r in RELATIONS})
    right_kind = _case(rel, {r.name: r.right_kind for r in RELATIONS})
    left = facts.select(left_kind.alias("kind"), F.col("left_name").alias("name"))
    right = facts.select(right_kind.alias("kind"), F.col("right_name").alias("name"))
    return left.unionByName(right).distinct()


def entity_sides(facts: DataFrame) -> DataFrame:
    """``(hr, relation, kind, name, pmid)`` for both sides of every fact."""
    rel = F.col("relation")
    left_kind = _case(rel, {r.name: r.left_kind for r in RELATIONS})
    right_kind = _case(rel, {r.name: r.right_kind for r in RELATIONS})
    left = facts.select("hr", "relation", left_kind.alias("kind"), F.col("left_name").alias("name"), "pmid")
    right = facts.select("hr", "relation", right_kind.alias("kind"), F.col("right_name").alias("name"), "pmid")
    return left.unionByName(right)


def upsert_entities(stored: DataFrame | None, facts: DataFrame) -> DataFrame:
    """Integer ids for every (kind, name) of the facts; stored ids never change.

    New names of a kind are numbered after the kind's stored maximum (0 if
    none), in ascending binary name order, without gaps. Returns stored and
    new rows together.
    """
    names = entity_names(facts)
    spark = facts.sparkSession
    if stored is None:
        stored = spark.createDataFrame([], "kind string, name string, id bigint")
    new = names.join(stored.select("kind", "name"), on=["kind", "name"], how="left_anti")
    # One row per entity kind: a fixed handful.
    maxima = F.broadcast(stored.groupBy("kind").agg(F.max("id").alias("base")))
    numbered = number_rows(new, ["name"], partition_by=["kind"], name="n")
    fresh = numbered.join(maxima, on="kind", how="left").select(
        "kind", "name", (F.coalesce("base", F.lit(0)) + F.col("n")).alias("id")
    )
    return stored.select("kind", "name", F.col("id").cast("long")).unionByName(fresh)


def entity_index(facts: DataFrame) -> DataFrame:
    """Per (hr, relation, kind, name): the sorted distinct article ids of its facts."""
    sides = entity_sides(facts).distinct()
    return sides.groupBy("hr", "relation", "kind", "name").agg(
        F.sort_array(F.collect_list("pmid")).alias("pmids")
    )


#: Article ids in one block of the blocked index.
BLOCK = 4096


def entity_blocks(facts: DataFrame, block: int = BLOCK) -> DataFrame:
    """The inverted index in blocks: per (hr, relation, kind, name) rows of up to ``block`` ids in ascending ranges.

    Columns: the four of the name, ``first_pmid``, ``last_pmid`` and ``pmids``,
    sorted as text. The names are sorted over all files and cut there, so a
    name with very many articles spreads over many rows, tasks and files.
    """
    key = ["hr", "relation", "kind", "name"]
    rows = sorted_files(entity_sides(facts).distinct(), [*key, "pmid"])
    pieces = rows.groupBy(*key, "_file_no", F.floor(F.col("_row_no") / block).alias("_piece"))
    return pieces.agg(F.sort_array(F.collect_list("pmid")).alias("pmids")).select(
        *key, F.get("pmids", F.lit(0)).alias("first_pmid"), F.element_at("pmids", -1).alias("last_pmid"), "pmids")


def join_blocks(blocks: DataFrame) -> DataFrame:
    """:func:`entity_index` from its blocks: one array of article ids per name."""
    ranges = F.sort_array(F.collect_list(F.struct("first_pmid", "pmids")))
    return blocks.groupBy("hr", "relation", "kind", "name").agg(F.flatten(F.transform(ranges, lambda b: b["pmids"])).alias("pmids"))


def article_index(facts: DataFrame) -> DataFrame:
    """Per (hr, pmid): the sorted distinct names of each entity kind linked to it across relations."""
    sides = entity_sides(facts).select("hr", "pmid", "kind", "name").distinct()
    aggs = [
        F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.col("name")))).alias(f"{kind}s")
        for kind in ENTITY_KINDS
    ]
    return sides.groupBy("hr", "pmid").agg(*aggs)


def vocabularies(facts: DataFrame) -> DataFrame:
    """Distinct names of each entity kind over all tiers, with their 1-based rank in binary order."""
    names = entity_names(facts)
    return number_rows(names, ["name"], partition_by=["kind"], name="position").select(
        "kind", "name", F.col("position").cast("int")
    )
