"""Evidence and literature queries as jobs over an input folder.

Lookups default to tier 2 and the hot names of the myeloma literature
(``Multiple myeloma``, ``t(4;14)``), so the default run touches the largest
groups of facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow import schemas
from regflow.operators import evidence as e
from regflow.operators import literature as lit
from regflow.plans import articles_load, evidence_load
from regflow.session import fresh_dir, input_key, stable_dir
from regflow.sources.sinks import table_exists_with_rows
from regflow.sources.tables import read_input
from regflow.streaming.evidence_stream import stream_checkpoint_root, stream_evidence_load

HR = 2
DISEASE = "Multiple myeloma"
MUTATION = "t(4;14)"
HIGHLIGHT_TERMS = ("t(4;14)", "multiple myeloma", "WHSC1", "MAF")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "evidence_lines")


# Session settings: folders that load_evidence and load_articles stored.
EVIDENCE_CONF = "regflow.evidence.dir"
ARTICLES_CONF = "regflow.articles.dir"


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored facts if the session names their folder, else those of the evidence lines."""
    location = spark.conf.get(EVIDENCE_CONF, None)
    if location:
        return evidence_load.read_facts(spark, location)
    return e.build_evidence(e.read_evidence_files(_lines(spark, data_dir)))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored articles, from the folder that the session names or else from this input's own, filled on first use."""
    location = spark.conf.get(ARTICLES_CONF, None)
    if not location:
        location = stable_dir(spark, "articles", data_dir)
        if not table_exists_with_rows(spark, f"{location}/articles"):
            articles_load.add_articles(read_input(spark, data_dir, "citation_xml"), location)
    return articles_load.read_articles(spark, location)


def read_evidence_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every evidence data line, read by its own file's header."""
    return e.read_evidence_files(_lines(spark, data_dir))


def build_evidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct literature facts: relation, tier, both names and the article id."""
    return facts(spark, data_dir)


def reject_evidence_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that give no fact in a table of their own and return it as stored."""
    location = fresh_dir(spark, "reject_evidence_lines") + "/rejected_lines"
    e.reject_evidence_lines(_lines(spark, data_dir)).write.parquet(location)
    return spark.read.parquet(location)


def new_evidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New facts of the lines against a store already holding them: empty by construction."""
    batch = facts(spark, data_dir)
    return e.new_evidence(batch, batch)


def load_evidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the evidence of ``data_dir`` into its own store folder; reruns add nothing."""
    location = stable_dir(spark, "evidence_store", data_dir)
    return evidence_load.load_evidence(_lines(spark, data_dir), location)


def stream_evidence_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the evidence lines of ``data_dir`` into a store; a rerun resumes from its checkpoint."""
    location = stable_dir(spark, "evidence_stream", data_dir)
    # The checkpoint belongs to the store it fills: a new store starts from the first file.
    checkpoint = f"{stream_checkpoint_root(spark)}/evidence_stream/{input_key(location)}"
    # A glob, so the source works whether the table is one Parquet file or a folder of them.
    source = f"{data_dir.rstrip('/')}/evidence_lines*.parquet"
    return stream_evidence_load(spark, source, location, checkpoint)


def upsert_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for every entity named by the facts, with nothing stored before."""
    location = fresh_dir(spark, "upsert_entities") + "/entities"
    e.upsert_entities(None, facts(spark, data_dir)).write.parquet(location)
    return spark.read.schema(schemas.ENTITIES).parquet(location)


def entity_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index: per tier, relation, kind and name, the sorted article ids."""
    return e.entity_index(facts(spark, data_dir))


def entity_index_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the inverted index in blocks, sorted by name, and return it with one row per name and article."""
    location = fresh_dir(spark, "entity_index") + "/entity_blocks"
    blocks = e.entity_blocks(facts(spark, data_dir))
    # One name's blocks lie together, so they are read without the other names'.
    blocks.repartitionByRange("name", "first_pmid").sortWithinPartitions("name", "first_pmid").write.parquet(location)
    return spark.read.parquet(location).select("hr", "relation", "kind", "name", F.explode("pmids").alias("pmid"))


def article_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier and article, the names of each kind linked to it across all relations."""
    return e.article_index(facts(spark, data_dir))


def vocabularies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct names of each entity kind over all tiers."""
    return e.vocabularies(facts(spark, data_dir))


def disease_facet_job(spark: SparkSession, data_dir: str, hr: int = HR, mutation: str | None = MUTATION, regulator: str | None = None,
                      regulon: str | None = None) -> DataFrame:
    """Disease names of the default tier, the mutation relations narrowed to the default mutation."""
    return lit.disease_facet(facts(spark, data_dir), hr, mutation=mutation, regulator=regulator, regulon=regulon)


def mutation_facet_job(spark: SparkSession, data_dir: str, hr: int = HR, disease: str | None = DISEASE, drug: str | None = None,
                       regulator: str | None = None) -> DataFrame:
    """Mutation names of the default tier, the disease relation narrowed to the default disease."""
    return lit.mutation_facet(facts(spark, data_dir), hr, disease=disease, drug=drug, regulator=regulator)


def regulator_facet_job(spark: SparkSession, data_dir: str, hr: int = HR, disease: str | None = DISEASE,
                        mutation: str | None = None) -> DataFrame:
    """Regulator names of the default tier, the disease relation narrowed to the default disease."""
    return lit.regulator_facet(facts(spark, data_dir), hr, disease=disease, mutation=mutation)


def regulon_facet_job(spark: SparkSession, data_dir: str, hr: int = HR, disease: str | None = DISEASE) -> DataFrame:
    """Regulon names of the default tier's disease-regulon facts for the default disease, one per fact."""
    return lit.regulon_facet(facts(spark, data_dir), hr, disease=disease)


def drug_facet_job(spark: SparkSession, data_dir: str, hr: int = HR, mutation: str | None = MUTATION) -> DataFrame:
    """Drug names of the default tier's mutation-drug facts for the default mutation, one per fact."""
    return lit.drug_facet(facts(spark, data_dir), hr, mutation=mutation)


def pair_pmids_job(spark: SparkSession, data_dir: str, relation: str = "mutation_regulator", hr: int = HR, left: str | None = MUTATION,
                   right: str | None = None) -> DataFrame:
    """Article ids linking the default mutation to any regulator in the default tier."""
    return lit.pair_pmids(facts(spark, data_dir), relation, hr, left=left, right=right)


def disease_mutation_pmids_job(spark: SparkSession, data_dir: str, hr: int = HR, disease: str | None = DISEASE,
                               mutation: str | None = MUTATION) -> DataFrame:
    """Article ids for the default disease and mutation: disease branch, then cancer branch."""
    return lit.disease_mutation_pmids(facts(spark, data_dir), hr, disease, mutation)


def term_pmids_job(spark: SparkSession, data_dir: str, relation: str = "mutation_drug", hr: int = HR, term: str = MUTATION) -> DataFrame:
    """Article ids of the default tier's mutation-drug facts naming the default mutation on either side."""
    return lit.term_pmids(facts(spark, data_dir), relation, hr, term)


def disease_mutation_term_pmids_job(spark: SparkSession, data_dir: str, hr: int = HR, term: str = MUTATION) -> DataFrame:
    """Article ids naming the default mutation in disease-mutation, then cancer-mutation facts."""
    return lit.disease_mutation_term_pmids(facts(spark, data_dir), hr, term)


def pair_counts_job(spark: SparkSession, data_dir: str, hr: int = HR, disease: str | None = DISEASE,
                    mutation: str | None = MUTATION, regulator: str | None = None, regulon: str | None = None,
                    drug: str | None = None) -> DataFrame:
    """The five article counts of the default tier for the default disease and mutation."""
    return lit.pair_counts(facts(spark, data_dir), hr, disease=disease, mutation=mutation, regulator=regulator, regulon=regulon, drug=drug)


def term_counts_job(spark: SparkSession, data_dir: str, hr: int = HR, term: str = MUTATION) -> DataFrame:
    """The five article counts of the default tier for the default mutation as a search term."""
    return lit.term_counts(facts(spark, data_dir), hr, term)


def all_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five article counts for every tier and lower-case name at once, for a search index."""
    if location := spark.conf.get(EVIDENCE_CONF, None):
        return evidence_load.term_counts(spark, location)
    return lit.all_term_counts(facts(spark, data_dir))


def page_pmids_job(spark: SparkSession, data_dir: str, page: int = 2, size: int = 5, relation: str = "disease_mutation", hr: int = HR,
                   left: str | None = lit.ALL_MYELOMAS, right: str | None = MUTATION) -> DataFrame:
    """One page of the ordered article ids for any myeloma and the default mutation, with the total.

    ``disease_mutation`` means both the disease and the cancer branch.
    """
    if relation == "disease_mutation":
        ids = lit.disease_mutation_pmids(facts(spark, data_dir), hr, left, right)
    else:
        ids = lit.pair_pmids(facts(spark, data_dir), relation, hr, left, right)
    return lit.page_pmids(ids, page, size)


def extract_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse citation records, quarantine malformed ones, store the articles table and return it."""
    location = fresh_dir(spark, "extract_articles")
    articles_load.add_articles(read_input(spark, data_dir, "citation_xml"), location)
    return articles_load.read_articles(spark, location).drop("record_no")


def highlight_articles_job(spark: SparkSession, data_dir: str, terms=HIGHLIGHT_TERMS) -> DataFrame:
    """Article abstracts with every occurrence of the given terms marked."""
    return lit.highlight_articles(articles(spark, data_dir), list(terms))


def pair_documents_job(spark: SparkSession, data_dir: str, relation: str = "disease_mutation", hr: int = HR, left: str | None = DISEASE,
                       right: str | None = MUTATION, page: int = 1, size: int = 10) -> DataFrame:
    """A page of highlighted articles for the default disease and mutation, with the total."""
    return lit.pair_documents(facts(spark, data_dir), articles(spark, data_dir), relation, hr, left, right, page=page, size=size)


def term_documents_job(spark: SparkSession, data_dir: str, relation: str = "mutation_drug", hr: int = HR, term: str = MUTATION, page: int = 1,
                       size: int = 10) -> DataFrame:
    """A page of highlighted articles for the default mutation in mutation-drug facts, with the total."""
    return lit.term_documents(facts(spark, data_dir), articles(spark, data_dir), relation, hr, term, page=page, size=size)


def load_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the articles for the document pages, and tell for every known or cited id whether its article is there."""
    location = stable_dir(spark, "articles", data_dir)
    return articles_load.load_articles(read_input(spark, data_dir, "citation_xml"), facts(spark, data_dir), location)
