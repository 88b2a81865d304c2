"""Queries over the causal network: paths, searches, profiles, programs and drawings.

Every query computes all keys at once and keeps the key as a column; the
key is an optional filter. Counts and lists of a regulon's children are
aggregated before they are joined, so joins never multiply child rows.
Regulators' names are broadcast, since a few hundred regulators carry every
line.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regflow.operators.ranking import number_rows
from regflow.operators.terms import DEFAULT_ALIASES, alias_table, as_terms, expand_terms
from regflow.plans.model import NetworkModel

FLOW_COLUMNS = (
    "row_ord",
    "regulon",
    "mutation",
    "regulator",
    "regulator_preferred",
    "mutation_role",
    "regulator_role",
    "hazard_ratio",
    "num_genes",
    "trans_program",
)


def regulator_names(m: NetworkModel) -> DataFrame:
    """Per regulator that is a gene: its symbol and a marker that a gene row exists.

    A few regulators carry most lines, and a join that moves the lines by
    regulator puts one regulator's in a single task. So the names go to the
    lines: they are broadcast, one row for each regulator, not for each gene.
    """
    names = m.genes.select(
        F.col("ensembl_id").alias("regulator"),
        F.col("preferred").alias("regulator_symbol"),
        F.lit(True).alias("has_gene_row"),
    )
    return F.broadcast(names.join(m.regulators.select("regulator"), on="regulator", how="left_semi"))


def gene_counts(m: NetworkModel) -> DataFrame:
    return m.regulon_genes.groupBy("regulon").agg(F.count(F.lit(1)).alias("num_genes"))


def _paths(m: NetworkModel) -> DataFrame:
    """Mutation edges that have a regulator edge for the same (regulon, regulator)."""
    return m.mutation_edges.join(m.regulator_edges, on=["regulon", "regulator"], how="inner")


def flows_with_symbol(m: NetworkModel, program: int | None = None, mutation_edges: DataFrame | None = None) -> DataFrame:
    """Causal flows plus ``regulator_symbol`` (the symbol without the id fallback).

    ``mutation_edges`` restricts the flows to those edges (a search passes only
    the edges it matched, so the joins run on them alone); any extra columns
    it carries, such as a search ``term``, are kept.
    """
    regulon_info = m.regulons.join(gene_counts(m), on="regulon", how="inner")
    if program is not None:
        regulon_info = regulon_info.where(F.col("trans_program") == F.lit(int(program)))
    start = m.mutation_edges if mutation_edges is None else mutation_edges
    extra = [c for c in start.columns if c not in m.mutation_edges.columns]
    # The edges are joined first: a stored model has both in the same buckets, so this join shuffles nothing.
    flows = start.join(m.regulator_edges, on=["regulon", "regulator"], how="inner").join(regulon_info, on="regulon", how="inner")
    flows = flows.join(regulator_names(m), on="regulator", how="left")
    return flows.select(
        *extra,
        F.col("row_ord").cast("long"),
        "regulon",
        "mutation",
        "regulator",
        F.coalesce("regulator_symbol", "regulator").alias("regulator_preferred"),
        "mutation_role",
        "regulator_role",
        "hazard_ratio",
        F.col("num_genes").cast("long"),
        F.col("trans_program").cast("int"),
        "regulator_symbol",
    )


def causal_flows(m: NetworkModel, program: int | None = None) -> DataFrame:
    """Every mutation -> regulator -> regulon path with both edges and at least one regulon gene.

    Repeated input lines give repeated flows, told apart by ``row_ord``. The
    display name is the regulator's symbol, or its id when it has none.
    """
    return flows_with_symbol(m, program).select(*FLOW_COLUMNS)


def program_flows(m: NetworkModel, program: int | None = None) -> DataFrame:
    """Causal flows of one program, or of every program: flows whose regulon has no program drop out."""
    flows = causal_flows(m, program)
    return flows.where(F.col("trans_program").isNotNull()) if program is None else flows


def _expansion(m: NetworkModel, terms: Iterable[str] | DataFrame, aliases: Sequence[Sequence[str]]) -> DataFrame:
    """``(term, name)`` alias expansion; broadcast when the terms came as a list (bounded by its length)."""
    spark = m.mutation_edges.sparkSession
    term_df, bounded = as_terms(spark, terms)
    expansion = expand_terms(term_df, alias_table(spark, aliases))
    return F.broadcast(expansion) if bounded else expansion


def search_flows(
    m: NetworkModel,
    terms: Iterable[str] | DataFrame,
    aliases: Sequence[Sequence[str]] = DEFAULT_ALIASES,
) -> DataFrame:
    """Flows whose mutation (``by_mutation``) or regulator symbol (``by_regulator``) is a term or alias.

    Matching is exact. The regulator-id fallback never matches, and a flow can
    appear under both headings. The terms select mutation edges first (by
    mutation name, or by the regulator ids whose symbol matches), so only the
    matched edges go through the flow joins.
    """
    expansion = _expansion(m, terms, aliases)
    edges = m.mutation_edges
    by_mutation = edges.join(expansion, edges.mutation == expansion.name, "inner").select(
        *edges.columns, "term", F.lit("by_mutation").alias("matched_by")
    )
    symbol_hits = m.genes.join(expansion, m.genes.preferred == expansion.name, "inner").select(
        "term", F.col("ensembl_id").alias("regulator")
    )
    by_regulator = edges.join(symbol_hits, on="regulator", how="inner").select(
        *edges.columns, "term", F.lit("by_regulator").alias("matched_by")
    )
    # Both kinds of match go through the flow joins together, once.
    matched = by_mutation.unionByName(by_regulator)
    return flows_with_symbol(m, mutation_edges=matched).select(
        "term", "matched_by", "row_ord", "regulon", "mutation", "regulator", "regulator_preferred"
    )


def search_flows_by_gene(
    m: NetworkModel,
    terms: Iterable[str] | DataFrame,
    aliases: Sequence[Sequence[str]] = DEFAULT_ALIASES,
) -> DataFrame:
    """Flows whose regulon holds a gene whose symbol is a term or alias (``by_reggenes``), once per term.

    The matched regulons select the mutation edges before the flow joins.
    """
    expansion = _expansion(m, terms, aliases)
    genes = m.genes.join(expansion, m.genes.preferred == expansion.name, "inner").select("term", "ensembl_id")
    regulons = genes.join(m.regulon_genes, on="ensembl_id", how="inner").select("term", "regulon").distinct()
    edges = m.mutation_edges.join(regulons, on="regulon", how="inner")
    return flows_with_symbol(m, mutation_edges=edges).select(
        "term", F.lit("by_reggenes").alias("matched_by"), "row_ord", "regulon", "mutation", "regulator"
    )


# Sections of a regulon profile, in display order.
PROFILE_SECTIONS = (
    "flow",
    "regulator",
    "gene",
    "drug",
    "mechanism",
    "hallmark",
    "enriched_hallmark",
    "target_class",
)

# Annotation kinds and the profile section each is listed under ("hallmark" is the lineage list).
_ANNOTATION_SECTIONS = {
    "drug": "drug",
    "mechanism": "mechanism",
    "lin_hallmark": "hallmark",
    "hallmark": "enriched_hallmark",
    "target_class": "target_class",
}

PROFILE_COLUMNS = (
    "regulon",
    "hazard_ratio",
    "trans_program",
    "num_flows",
    "num_genes",
    "section",
    "name",
    "regulator",
    "symbol",
    "role",
    "regulator_role",
    "value",
    "row_ord",
)


def _profile_item(section: str, name=None, regulator=None, symbol=None, role=None, regulator_role=None,
                  value=None, row_ord=None) -> list:
    def typed(col, dtype):
        return (F.col(col) if isinstance(col, str) else F.lit(None)).cast(dtype)

    return [
        "regulon",
        F.lit(section).alias("section"),
        typed(name, "string").alias("name"),
        typed(regulator, "string").alias("regulator"),
        typed(symbol, "string").alias("symbol"),
        typed(role, "string").alias("role"),
        typed(regulator_role, "string").alias("regulator_role"),
        typed(value, "double").alias("value"),
        typed(row_ord, "long").alias("row_ord"),
    ]


def regulon_profiles(m: NetworkModel, regulon: str | None = None) -> DataFrame:
    """Full profile of each regulon, one row per listed item.

    Every row repeats the regulon's header: hazard, program, ``num_flows``
    (paths with both edges; genes not required) and ``num_genes``. ``section``
    says what the row lists:

    * ``flow``: ``name`` is the mutation, with ``regulator``, ``symbol`` (the
      regulator's display name), ``role`` (mutation role), ``regulator_role``
      and ``row_ord``;
    * ``regulator``: ``name`` and ``regulator`` are the regulator id, ``symbol``
      its gene symbol (NULL kept), ``regulator_role``, ``value`` its own hazard;
    * ``gene``: ``name`` is the Ensembl id, ``symbol`` the gene symbol (NULL kept);
    * ``drug``, ``mechanism``, ``hallmark`` (the lineage list),
      ``enriched_hallmark``: ``name``;
    * ``target_class``: ``name`` and ``value`` (its p-value).

    A regulon with nothing listed has one row with a NULL section. The long
    form keeps every row small however many flows one regulon has: counts are
    partial aggregates and the items are joined to one header row per regulon,
    so no list of a regulon is ever gathered into one value.
    """
    regulons = m.regulons
    if regulon is not None:
        regulons = regulons.where(F.col("regulon") == regulon)
    names = regulator_names(m)
    paths = _paths(m).join(names, on="regulator", how="left").withColumn(
        "regulator_preferred", F.coalesce("regulator_symbol", "regulator")
    )
    flow_counts = _paths(m).groupBy("regulon").agg(F.count(F.lit(1)).alias("num_flows"))
    header = (
        regulons.join(flow_counts, on="regulon", how="left")
        .join(gene_counts(m), on="regulon", how="left")
        .select(
            "regulon",
            "hazard_ratio",
            F.col("trans_program").cast("int"),
            F.coalesce("num_flows", F.lit(0)).cast("long").alias("num_flows"),
            F.coalesce("num_genes", F.lit(0)).cast("long").alias("num_genes"),
        )
    )
    flows = paths.select(*_profile_item(
        "flow", name="mutation", regulator="regulator", symbol="regulator_preferred", role="mutation_role",
        regulator_role="regulator_role", row_ord="row_ord",
    ))
    regulators = (
        m.regulator_edges.join(names, on="regulator", how="left")
        .join(m.regulators.withColumnRenamed("hazard_ratio", "regulator_hazard"), on="regulator", how="left")
        .select(*_profile_item(
            "regulator", name="regulator", regulator="regulator", symbol="regulator_symbol",
            regulator_role="regulator_role", value="regulator_hazard",
        ))
    )
    genes = m.regulon_genes.join(m.genes.select("ensembl_id", "preferred"), on="ensembl_id", how="left").select(
        *_profile_item("gene", name="ensembl_id", symbol="preferred")
    )
    items = flows.unionByName(regulators).unionByName(genes)
    ann = m.regulon_annotations
    for kind, section in _ANNOTATION_SECTIONS.items():
        rows = ann.where(F.col("kind") == kind)
        if kind == "target_class":
            items = items.unionByName(rows.select(*_profile_item(section, name="name", value="pval")))
        else:
            items = items.unionByName(rows.select("regulon", "name").distinct().select(*_profile_item(section, name="name")))
    return header.join(items, on="regulon", how="left").select(*PROFILE_COLUMNS)


def list_regulons(m: NetworkModel) -> DataFrame:
    """Every regulon and its hazard ratio."""
    return m.regulons.select("regulon", "hazard_ratio")


def mutation_targets(m: NetworkModel, mutation: str | None = None) -> DataFrame:
    """Per mutation edge: regulator, display name, regulon, role, regulon hazard and program.

    Needs no regulator edge. The optional mutation filter ignores case.
    """
    edges = m.mutation_edges
    if mutation is not None:
        edges = edges.where(F.lower("mutation") == F.lower(F.lit(mutation)))
    out = edges.join(m.regulons, on="regulon", how="inner").join(regulator_names(m), on="regulator", how="left")
    return out.select(
        F.col("row_ord").cast("long"),
        "mutation",
        "regulator",
        F.coalesce("regulator_symbol", "regulator").alias("regulator_preferred"),
        "regulon",
        "mutation_role",
        "hazard_ratio",
        F.col("trans_program").cast("int"),
    )


def regulator_targets(m: NetworkModel, regulator: str | None = None) -> DataFrame:
    """Per regulator path: the regulator's hazard and symbol, regulon, role, regulon hazard, mutation, program.

    The symbol falls back to the regulator id only when there is no gene row;
    a gene row with a NULL symbol keeps NULL. The filter ignores case.
    """
    paths = _paths(m)
    if regulator is not None:
        paths = paths.where(F.lower("regulator") == F.lower(F.lit(regulator)))
    out = (
        paths.join(m.regulators.withColumnRenamed("hazard_ratio", "regulator_hazard"), on="regulator", how="left")
        .join(m.regulons, on="regulon", how="inner")
        .join(regulator_names(m), on="regulator", how="left")
    )
    return out.select(
        F.col("row_ord").cast("long"),
        "regulator",
        "regulator_hazard",
        F.when(F.col("has_gene_row"), F.col("regulator_symbol")).otherwise(F.col("regulator")).alias("preferred"),
        "regulon",
        "regulator_role",
        "hazard_ratio",
        "mutation",
        F.col("trans_program").cast("int"),
    )


def program_regulons(m: NetworkModel, program: int | None = None) -> DataFrame:
    """Regulons of each program with gene and mutation-edge counts, and the program's regulon count.

    Regulons without genes, without mutation edges or without a program drop out.
    """
    regulons = m.regulons.where(F.col("trans_program").isNotNull())
    if program is not None:
        regulons = regulons.where(F.col("trans_program") == F.lit(int(program)))
    edge_counts = m.mutation_edges.groupBy("regulon").agg(F.count(F.lit(1)).alias("num_mutation_edges"))
    rows = regulons.join(gene_counts(m), on="regulon", how="inner").join(edge_counts, on="regulon", how="inner")
    per_program = rows.groupBy("trans_program").agg(F.count(F.lit(1)).alias("num_regulons"))
    return rows.join(per_program, on="trans_program", how="inner").select(
        F.col("trans_program").cast("int"),
        "regulon",
        "hazard_ratio",
        F.col("num_genes").cast("long"),
        F.col("num_mutation_edges").cast("long"),
        F.col("num_regulons").cast("long"),
    )


def program_genes(m: NetworkModel, program: int | None = None) -> DataFrame:
    """Distinct genes of each program through regulon membership, with the program's gene count."""
    regulons = m.regulons.where(F.col("trans_program").isNotNull()).select("regulon", "trans_program")
    if program is not None:
        regulons = regulons.where(F.col("trans_program") == F.lit(int(program)))
    pairs = regulons.join(m.regulon_genes, on="regulon", how="inner").select("trans_program", "ensembl_id").distinct()
    per_program = pairs.groupBy("trans_program").agg(F.count(F.lit(1)).alias("num_genes"))
    return (
        pairs.join(m.genes, on="ensembl_id", how="left")
        .join(per_program, on="trans_program", how="inner")
        .select(
            F.col("trans_program").cast("int"),
            "ensembl_id",
            "entrez_id",
            "preferred",
            F.col("num_genes").cast("long"),
        )
    )


def model_summary(m: NetworkModel) -> DataFrame:
    """One row counting regulons, regulators, mutations, patients, flows and distinct programs.

    Flows here need both edges but no genes. The six one-row counts are
    stacked as (metric, value) rows and folded into one row, with no join.
    """
    metrics = [
        ("num_regulons", m.regulons.agg(F.count(F.lit(1)).alias("value"))),
        ("num_regulators", m.regulators.agg(F.count(F.lit(1)).alias("value"))),
        ("num_mutations", m.mutations.agg(F.count(F.lit(1)).alias("value"))),
        ("num_patients", m.patients.agg(F.count(F.lit(1)).alias("value"))),
        ("num_flows", _paths(m).agg(F.count(F.lit(1)).alias("value"))),
        ("num_programs", m.regulons.agg(F.count_distinct("trans_program").alias("value"))),
    ]
    stacked = None
    for name, df in metrics:
        part = df.select(F.lit(name).alias("metric"), F.col("value").cast("long"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(
        *[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name, _ in metrics]
    )


# Order in which a term is tried against the model's name kinds.
CLASSIFY_ORDER = ("regulator", "mutation", "bicluster", "gene")


def _named_entities(m: NetworkModel, keys: DataFrame) -> DataFrame:
    """Per lower-case key of ``keys``: the kind of model name it matches first (by ``CLASSIFY_ORDER``).

    Each name table is semi-joined with the keys before the union, so only
    names that some term asks for are aggregated, and the aggregate keeps the
    winning kind's rank (a number) rather than its text.
    """
    sources = {
        "regulator": [m.regulators.select(F.lower("regulator").alias("key"))],
        "mutation": [m.mutations.select(F.lower("mutation").alias("key"))],
        "bicluster": [m.regulons.select(F.lower("regulon").alias("key"))],
        "gene": [
            m.genes.select(F.lower("ensembl_id").alias("key")),
            m.genes.where(F.col("preferred").isNotNull()).select(F.lower("preferred").alias("key")),
        ],
    }
    out = None
    for rank, kind in enumerate(CLASSIFY_ORDER, start=1):
        for names in sources[kind]:
            part = names.join(keys, on="key", how="left_semi").select("key", F.lit(rank).alias("rank"))
            out = part if out is None else out.unionByName(part)
    best = out.groupBy("key").agg(F.min("rank").alias("rank"))
    label = F.element_at(F.array(*[F.lit(kind) for kind in CLASSIFY_ORDER]), F.col("rank"))
    return best.select("key", label.alias("type"))


def classify_terms(m: NetworkModel, terms: Iterable[str] | DataFrame) -> DataFrame:
    """Say for each term whether it names a program, regulator, mutation, regulon (``bicluster``) or gene.

    A term starting with the exact text ``Pr-`` is a program when the rest is
    an integer equal to a stored program, and not found otherwise. Any other
    term takes the first kind that has it, ignoring case; genes match by
    Ensembl id or symbol, not Entrez id.
    """
    spark = m.regulons.sparkSession
    term_df, bounded = as_terms(spark, terms)
    is_program = F.col("term").startswith("Pr-")
    rest = F.substring(F.col("term"), 4, 1 << 30)
    program_no = F.when(F.regexp_like(rest, F.lit(r"^\s*[+-]?[0-9]+\s*$")), F.trim(rest).try_cast("int"))
    programs = m.regulons.where(F.col("trans_program").isNotNull()).select(
        F.col("trans_program").alias("program_no"), F.lit("program").alias("program_type")
    ).distinct()
    prog_terms = term_df.where(is_program).withColumn("program_no", program_no)
    prog = prog_terms.join(programs, on="program_no", how="left").select(
        "term", F.col("program_type").alias("type")
    )
    other_terms = term_df.where(~is_program).withColumn("key", F.lower("term"))
    keys = other_terms.select("key").distinct()
    if bounded:
        keys = F.broadcast(keys)
    names = _named_entities(m, keys)
    other = other_terms.join(names, on="key", how="left").select("term", "type")
    both = prog.unionByName(other)
    return both.select(
        "term",
        F.when(F.col("type").isNotNull(), F.lit("yes")).otherwise(F.lit("no")).alias("found"),
        F.coalesce("type", F.lit("NA")).alias("type"),
    )


def complete_terms(m: NetworkModel, prefix: str) -> DataFrame:
    """Autocomplete a prefix against the model's names.

    ``Pr-<digits>`` completes to the distinct programs whose number starts
    with those digits, in numeric order. Any other prefix matches, ignoring
    case, regulator ids, mutations, gene symbols and Ensembl ids, in that order
    and with duplicates kept; ``%`` and ``_`` in the prefix act as wildcards.
    ``position`` gives the order.
    """
    program_prefix = prefix.startswith("Pr-") and prefix[3:].isdigit() or prefix == "Pr-"
    if program_prefix:
        digits = prefix[3:]
        progs = m.regulons.where(F.col("trans_program").isNotNull()).select("trans_program").distinct()
        progs = progs.where(F.col("trans_program").cast("string").startswith(digits))
        ranked = number_rows(progs, ["trans_program"], name="position")
        return ranked.select(
            F.col("position").cast("int"),
            F.lit("program").alias("source"),
            F.concat(F.lit("Pr-"), F.col("trans_program").cast("string")).alias("name"),
        )
    pattern = prefix.replace("\\", "\\\\") + "%"
    # What comes before a wildcard is compared with the sorted key, which lets the scan skip row groups.
    plain = re.split("[%_]", prefix)[0]
    found = m.names.where(F.col("key").startswith(F.lower(F.lit(plain))) & F.col("name").ilike(pattern))
    # Names are those of genes and mutations: each source fits one task, and positions go on from one to the next.
    counts = found.groupBy("source_rank").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("source_rank").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("source_rank").orderBy("name"))
    ranked = found.withColumn("place", place).join(F.broadcast(counts.select("source_rank", before.alias("before"))), "source_rank")
    return ranked.select((F.col("before") + F.col("place")).cast("int").alias("position"), "source", "name")


def _gene_keys(m: NetworkModel) -> DataFrame:
    """(key, ensembl_id) for each gene's Entrez id, Ensembl id and symbol, lower case, each pair once."""
    ids = m.genes.select(
        "ensembl_id",
        F.explode(F.array_distinct(F.filter(
            F.array(F.lower("entrez_id"), F.lower("ensembl_id"), F.lower("preferred")), lambda x: x.isNotNull()
        ))).alias("key"),
    )
    return ids


def resolve_genes(m: NetworkModel, terms: Iterable[str] | DataFrame) -> DataFrame:
    """The first gene (smallest Ensembl id) whose Entrez id, Ensembl id or symbol equals each term.

    Comparison ignores case. A miss gives ``NA`` in all three fields; a NULL
    field of a found gene stays NULL.
    """
    spark = m.genes.sparkSession
    term_df, _ = as_terms(spark, terms)
    keyed = term_df.withColumn("key", F.lower("term"))
    hits = keyed.join(_gene_keys(m), on="key", how="left")
    chosen = hits.groupBy("term").agg(F.min("ensembl_id").alias("ensembl_id"))
    out = chosen.join(m.genes, on="ensembl_id", how="left")
    found = F.col("ensembl_id").isNotNull()
    return out.select(
        "term",
        F.when(found, F.col("ensembl_id")).otherwise(F.lit("NA")).alias("ensembl_id"),
        F.when(found, F.col("entrez_id")).otherwise(F.lit("NA")).alias("entrez_id"),
        F.when(found, F.col("preferred")).otherwise(F.lit("NA")).alias("preferred"),
    )


def regulons_for_genes(m: NetworkModel, terms: Iterable[str] | DataFrame) -> DataFrame:
    """Regulons and their hazard for every gene whose Entrez id, Ensembl id or symbol equals a term.

    Comparison ignores case; a gene matching by two ids counts once.
    """
    spark = m.genes.sparkSession
    term_df, _ = as_terms(spark, terms)
    keyed = term_df.withColumn("key", F.lower("term"))
    genes = keyed.join(_gene_keys(m), on="key", how="inner").select("term", "ensembl_id").distinct()
    return (
        genes.join(m.regulon_genes, on="ensembl_id", how="inner")
        .join(m.regulons, on="regulon", how="inner")
        .select("term", "ensembl_id", "regulon", "hazard_ratio")
    )


def regulon_graph_nodes(m: NetworkModel, regulon: str | None = None) -> DataFrame:
    """Nodes of each regulon's drawing: the regulon (``bicluster``), its regulators (``tf``), their mutations.

    Regulators are named by their display name; nodes are distinct.
    """
    edges = m.regulator_edges
    if regulon is not None:
        edges = edges.where(F.col("regulon") == regulon)
    named = edges.join(regulator_names(m), on="regulator", how="left").withColumn(
        "regulator_name", F.coalesce("regulator_symbol", "regulator")
    )
    regulon_nodes = edges.select("regulon", F.lit("bicluster").alias("node_class"), F.col("regulon").alias("name"))
    tf_nodes = named.select("regulon", F.lit("tf").alias("node_class"), F.col("regulator_name").alias("name"))
    muts = m.mutation_edges.join(edges, on=["regulon", "regulator"], how="left_semi")
    mutation_nodes = muts.select("regulon", F.lit("mutation").alias("node_class"), F.col("mutation").alias("name"))
    return regulon_nodes.unionByName(tf_nodes).unionByName(mutation_nodes).distinct()


def regulon_graph_edges(m: NetworkModel, regulon: str | None = None) -> DataFrame:
    """Numbered edges of each regulon's drawing, regulator edges first, parallel edges kept.

    ``edge_id`` counts from 0 within the regulon in order of edge kind,
    source, target and class; classes use ``_`` for ``-``.
    """
    edges = m.regulator_edges
    if regulon is not None:
        edges = edges.where(F.col("regulon") == regulon)
    names = regulator_names(m)
    named = edges.join(names, on="regulator", how="left").withColumn(
        "regulator_name", F.coalesce("regulator_symbol", "regulator")
    )
    reg_edges = named.select(
        "regulon",
        F.lit(0).alias("kind"),
        F.col("regulator_name").alias("source"),
        F.col("regulon").alias("target"),
        F.translate("regulator_role", "-", "_").alias("edge_class"),
    )
    muts = m.mutation_edges.join(named.select("regulon", "regulator", "regulator_name"), on=["regulon", "regulator"], how="inner")
    mut_edges = muts.select(
        "regulon",
        F.lit(1).alias("kind"),
        F.col("mutation").alias("source"),
        F.col("regulator_name").alias("target"),
        F.translate("mutation_role", "-", "_").alias("edge_class"),
    )
    all_edges = reg_edges.unionByName(mut_edges)
    numbered = number_rows(all_edges, ["kind", "source", "target", "edge_class"], partition_by=["regulon"], name="edge_id")
    return numbered.select("regulon", (F.col("edge_id") - 1).cast("int").alias("edge_id"), "source", "target", "edge_class")
