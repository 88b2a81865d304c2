"""Literature queries over evidence facts: facets, article ids, counts, paging, articles and highlights.

Every query reads one tier (``hr``); on a stored evidence table partitioned
by relation and tier the filters prune partitions. Name filters ignore case.
"No filter" values follow the evidence vocabulary: ``All`` for mutations,
regulators and drugs where noted, ``All myelomas`` for diseases and
``All Cancers`` for cancers.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.text import literal_ci_pattern, literal_replacement, strip_ws
from regflow.operators.ranking import number_rows
from regflow.operators.xml_records import parse_xml, whole_text

ALL = "All"
ALL_MYELOMAS = "All myelomas"
ALL_CANCERS = "All Cancers"

# Values that leave a side unconstrained in article-id lookups, by the side's entity kind.
PAIR_WILDCARDS = {"disease": (ALL_MYELOMAS,), "cancer": (ALL_CANCERS, ALL)}
OTHER_WILDCARDS = (ALL,)

# Relations of the single-relation lookups, with the entity kind of each side.
PAIR_RELATIONS = {
    "cancer_mutation": ("cancer", "mutation"),
    "disease_mutation": ("disease", "mutation"),
    "disease_regulator": ("disease", "regulator"),
    "disease_regulon": ("disease", "regulon"),
    "mutation_regulator": ("mutation", "regulator"),
    "mutation_drug": ("mutation", "drug"),
}

COUNT_COLUMNS = (
    "num_disease_mutation_pmids",
    "num_disease_regulator_pmids",
    "num_disease_regulon_pmids",
    "num_mutation_regulator_pmids",
    "num_mutation_drug_pmids",
)


def _eq(col: str, value: str) -> Column:
    return F.lower(F.col(col)) == F.lower(F.lit(value))


def _open(value: str | None, wildcards: Sequence[str]) -> bool:
    return value is None or value in wildcards


def _tier(ev: DataFrame, hr: int) -> DataFrame:
    return ev.where(F.col("hr") == F.lit(int(hr)))


def _narrowed(relation: str, side: str, value: str | None, wildcards: Sequence[str]) -> Column:
    cond = F.col("relation") == relation
    if not _open(value, wildcards):
        cond = cond & _eq(side, value)
    return cond


def _ranked_names(names: DataFrame) -> DataFrame:
    return number_rows(names.distinct(), ["name"], name="position").select("name", F.col("position").cast("int"))


def disease_facet(ev: DataFrame, hr: int, mutation: str | None = None, regulator: str | None = None,
                  regulon: str | None = None) -> DataFrame:
    """Sorted distinct disease names of a tier; each filter narrows only its own relations."""
    any_mut = (ALL,)
    cond = (
        _narrowed("cancer_mutation", "right_name", mutation, any_mut)
        | _narrowed("disease_mutation", "right_name", mutation, any_mut)
        | _narrowed("disease_regulator", "right_name", regulator, (ALL,))
        | _narrowed("disease_regulon", "right_name", regulon, ())
    )
    names = _tier(ev, hr).where(cond).select(F.col("left_name").alias("name"))
    return _ranked_names(names)


def mutation_facet(ev: DataFrame, hr: int, disease: str | None = None, drug: str | None = None,
                   regulator: str | None = None) -> DataFrame:
    """Sorted distinct mutation names of a tier from the disease, drug and regulator relations."""
    t = _tier(ev, hr)
    from_disease = t.where(_narrowed("disease_mutation", "left_name", disease, (ALL_MYELOMAS, ALL_CANCERS))).select(
        F.col("right_name").alias("name")
    )
    others = t.where(
        _narrowed("mutation_drug", "right_name", drug, ())
        | _narrowed("mutation_regulator", "right_name", regulator, (ALL,))
    ).select(F.col("left_name").alias("name"))
    return _ranked_names(from_disease.unionByName(others))


def regulator_facet(ev: DataFrame, hr: int, disease: str | None = None, mutation: str | None = None) -> DataFrame:
    """Sorted distinct regulator names of a tier from the disease and mutation relations."""
    cond = _narrowed("disease_regulator", "left_name", disease, (ALL_MYELOMAS, ALL_CANCERS)) | _narrowed(
        "mutation_regulator", "left_name", mutation, (ALL,)
    )
    names = _tier(ev, hr).where(cond).select(F.col("right_name").alias("name"))
    return _ranked_names(names)


def regulon_facet(ev: DataFrame, hr: int, disease: str | None = None) -> DataFrame:
    """Regulon names of a tier's disease-regulon facts, one per fact, numbered in name order."""
    names = _tier(ev, hr).where(
        _narrowed("disease_regulon", "left_name", disease, (ALL_MYELOMAS, ALL_CANCERS))
    ).select(F.col("right_name").alias("name"))
    return number_rows(names, ["name"], name="position").select("name", F.col("position").cast("int"))


def drug_facet(ev: DataFrame, hr: int, mutation: str | None = None) -> DataFrame:
    """Drug names of a tier's mutation-drug facts, one per fact; ``All`` is an ordinary name here."""
    return _tier(ev, hr).where(_narrowed("mutation_drug", "left_name", mutation, ())).select(
        F.col("right_name").alias("name")
    )


def _pair_condition(relation: str, left: str | None, right: str | None) -> Column:
    left_kind, right_kind = PAIR_RELATIONS[relation]
    cond = F.col("relation") == relation
    if not _open(left, PAIR_WILDCARDS.get(left_kind, OTHER_WILDCARDS)):
        cond = cond & _eq("left_name", left)
    if not _open(right, PAIR_WILDCARDS.get(right_kind, OTHER_WILDCARDS)):
        cond = cond & _eq("right_name", right)
    return cond


def _term_condition(relation: str, term: str) -> Column:
    return (F.col("relation") == relation) & (_eq("left_name", term) | _eq("right_name", term))


def pair_pmids(ev: DataFrame, relation: str, hr: int, left: str | None = None, right: str | None = None) -> DataFrame:
    """Distinct article ids linking a pair in one relation and tier; either side may be open."""
    return _tier(ev, hr).where(_pair_condition(relation, left, right)).select("pmid").distinct()


def disease_mutation_pmids(ev: DataFrame, hr: int, disease: str | None = None, mutation: str | None = None) -> DataFrame:
    """Disease-relation ids (branch 1), then cancer-relation ids (branch 2); an id in both appears twice."""
    t = _tier(ev, hr)
    one = t.where(_pair_condition("disease_mutation", disease, mutation)).select(F.lit(1).alias("branch"), "pmid")
    two = t.where(_pair_condition("cancer_mutation", disease, mutation)).select(F.lit(2).alias("branch"), "pmid")
    return one.unionByName(two).distinct()


def term_pmids(ev: DataFrame, relation: str, hr: int, term: str) -> DataFrame:
    """Distinct article ids of a relation and tier where either side equals the term."""
    return _tier(ev, hr).where(_term_condition(relation, term)).select("pmid").distinct()


def disease_mutation_term_pmids(ev: DataFrame, hr: int, term: str) -> DataFrame:
    """Term ids of the disease-mutation relation (branch 1), then of the cancer-mutation relation (branch 2)."""
    t = _tier(ev, hr)
    one = t.where(_term_condition("disease_mutation", term)).select(F.lit(1).alias("branch"), "pmid")
    two = t.where(_term_condition("cancer_mutation", term)).select(F.lit(2).alias("branch"), "pmid")
    return one.unionByName(two).distinct()


def _five_counts(ev: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """One row of distinct-id counts under each condition; ``disease_mutation`` adds its two branches."""
    keyed = None
    for key, cond in conditions.items():
        part = ev.where(cond).select(F.lit(key).alias("key"), "pmid")
        keyed = part if keyed is None else keyed.unionByName(part)
    distinct = keyed.distinct()
    key = F.col("key")
    return distinct.agg(
        F.count(F.when(key.isin("disease_mutation", "cancer_mutation"), 1)).alias("num_disease_mutation_pmids"),
        F.count(F.when(key == "disease_regulator", 1)).alias("num_disease_regulator_pmids"),
        F.count(F.when(key == "disease_regulon", 1)).alias("num_disease_regulon_pmids"),
        F.count(F.when(key == "mutation_regulator", 1)).alias("num_mutation_regulator_pmids"),
        F.count(F.when(key == "mutation_drug", 1)).alias("num_mutation_drug_pmids"),
    ).select(*[F.col(c).cast("long") for c in COUNT_COLUMNS])


def pair_counts(ev: DataFrame, hr: int, disease: str | None = None, mutation: str | None = None,
                regulator: str | None = None, regulon: str | None = None, drug: str | None = None) -> DataFrame:
    """Five article counts for a tier and a set of entity filters, one per relation, in one scan."""
    return _five_counts(
        _tier(ev, hr),
        {
            "disease_mutation": _pair_condition("disease_mutation", disease, mutation),
            "cancer_mutation": _pair_condition("cancer_mutation", disease, mutation),
            "disease_regulator": _pair_condition("disease_regulator", disease, regulator),
            "disease_regulon": _pair_condition("disease_regulon", disease, regulon),
            "mutation_regulator": _pair_condition("mutation_regulator", mutation, regulator),
            "mutation_drug": _pair_condition("mutation_drug", mutation, drug),
        },
    )


def term_counts(ev: DataFrame, hr: int, term: str) -> DataFrame:
    """The five article counts for a search term in one tier."""
    return _five_counts(
        _tier(ev, hr),
        {name: _term_condition(name, term) for name in PAIR_RELATIONS},
    )


#: The relations that each column of COUNT_COLUMNS counts.
_COUNTED = {
    "num_disease_mutation_pmids": ("disease_mutation", "cancer_mutation"),
    "num_disease_regulator_pmids": ("disease_regulator",),
    "num_disease_regulon_pmids": ("disease_regulon",),
    "num_mutation_regulator_pmids": ("mutation_regulator",),
    "num_mutation_drug_pmids": ("mutation_drug",),
}
WORD_KEYS = ("hr", "term", "relation", "word", "other_id")


def term_words(ev: DataFrame) -> DataFrame:
    """The articles of every (tier, lower-case name, relation) as bitmaps, 64 article numbers to a word.

    Bit ``pmid % 64`` of the word ``pmid / 64`` stands for an article. Words of
    several loads are merged by OR, so a repeated fact changes nothing. An id
    that isn't a plain number has a word of its own, under ``other_id``.
    """
    number = F.expr("try_cast(pmid AS BIGINT)")
    plain = (number >= 0) & (number.cast("string") == F.col("pmid"))
    sides = F.explode(F.array(F.lower("left_name"), F.lower("right_name"))).alias("term")
    bits = ev.select("hr", sides, "relation", "pmid").select(
        "hr", "term", "relation",
        F.when(plain, F.shiftright(number, 6)).alias("word"),
        F.when(~F.coalesce(plain, F.lit(False)), F.col("pmid")).alias("other_id"),
        F.when(plain, F.expr("shiftleft(1L, CAST(try_cast(pmid AS BIGINT) % 64 AS INT))")).otherwise(F.lit(1)).alias("bits"))
    return merge_words(bits)


def merge_words(words: DataFrame) -> DataFrame:
    """One row per word, from any number of loads."""
    return words.groupBy(*WORD_KEYS).agg(F.bit_or("bits").alias("bits"))


def count_words(words: DataFrame) -> DataFrame:
    """The five article counts of every (tier, lower-case name), from merged words."""
    bits = F.bit_count("bits")
    return words.groupBy("hr", "term").agg(*(
        F.coalesce(F.sum(F.when(F.col("relation").isin(*relations), bits)), F.lit(0)).cast("long").alias(name)
        for name, relations in _COUNTED.items()
    )).select(F.col("hr").cast("int"), "term", *COUNT_COLUMNS)


def all_term_counts(ev: DataFrame) -> DataFrame:
    """The five term counts for every (tier, lower-case name) at once: a search index."""
    return count_words(term_words(ev))


#: Article ids are consecutive numbers, so a range of this length holds few of them.
_IDS_A_RANGE = 10_000


def page_pmids(ids: DataFrame, page: int, size: int) -> DataFrame:
    """One page of an ordered id list, with the unpaged ``total``.

    Order: branch (1 when absent), pmid as a number, pmid as text. If the
    whole list fits one page it is returned whatever ``page`` is.

    The list is never sorted as a whole. Its ids are counted by ranges of
    numbers, which tells where each range starts in the list, and only the
    ranges that the page touches are put in order.
    """
    if int(page) < 1 or int(size) < 1:
        raise ValueError(f"page and size must be at least 1, got page={page}, size={size}")
    if "branch" not in ids.columns:
        ids = ids.withColumn("branch", F.lit(1))
    number = F.col("pmid").try_cast("decimal(38,0)")
    # Ids that are no numbers come first; their ranges are the texts with the same four letters in front.
    place = F.struct(
        F.col("branch").cast("int").alias("branch"), F.floor(number / _IDS_A_RANGE).alias("thousands"),
        F.when(number.isNull(), F.substring("pmid", 1, 4)).alias("letters"))
    ids = ids.select(F.col("branch").cast("int"), "pmid", place.alias("range"))

    lo, hi = (int(page) - 1) * int(size) + 1, int(page) * int(size)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ids.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    touched = ranges.where((F.col("total") <= int(size)) | (F.col("before") < hi) & (F.col("before") + F.col("n") >= lo))
    # A page touches at most as many ranges as it has ids.
    near = ids.join(F.broadcast(touched.drop("n")), "range")
    in_range = Window.partitionBy("range").orderBy(number, "pmid")
    placed = near.withColumn("position", F.col("before") + F.row_number().over(in_range))
    keep = (F.col("total") <= int(size)) | F.col("position").between(lo, hi)
    return placed.where(keep).select(F.col("position").cast("int"), "branch", "pmid", "total")


def _citation_fields(root: ET.Element) -> dict[str, str | None]:
    """Article id, title, first abstract section and date of a citation record."""
    citation = root.find("MedlineCitation") if root.tag == "PubmedArticle" else None
    if citation is None:
        return {}
    year, month = (citation.find(f"Article//PubDate/{part}") for part in ("Year", "Month"))
    return {
        "pmid": whole_text(citation.find("PMID")),
        "title": whole_text(citation.find("Article/ArticleTitle")),
        "abstract": whole_text(citation.find("Article/Abstract/AbstractText")),
        "pubdate": "" if year is None or month is None else f"{whole_text(year)}/{whole_text(month)}",
    }


def parse_citations(records: DataFrame) -> DataFrame:
    """Citation records with ``pmid``, ``title``, ``abstract``, ``pubdate`` and ``problem``, each record parsed once.

    ``problem`` is NULL for well-formed records. Titles and abstracts are whole
    element text, nested tags included; the abstract is its first section, and
    ``''`` when absent; ``pubdate`` is ``Year/Month`` when both exist, else ``''``.
    """
    parsed = parse_xml(records, _citation_fields, ("pmid", "title", "abstract", "pubdate"))
    return parsed.withColumn("pmid", strip_ws("pmid"))


def split_citation_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed, malformed) citation records."""
    parsed = parse_citations(records)
    well_formed = F.col("problem").isNull()
    return parsed.where(well_formed).select(*records.columns), parsed.where(~well_formed).select(*records.columns)


def latest_articles(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per article id the fields of its record with the greatest ``record_no``; records without an id give none."""
    named = parsed.where(F.col("pmid") != "")
    latest = named.groupBy("pmid", *keep).agg(F.max_by(F.struct("title", "abstract", "pubdate", "record_no"), "record_no").alias("a"))
    return latest.select("pmid", *keep, "a.title", "a.abstract", "a.pubdate", "a.record_no")


def extract_articles(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One article per PMID of well-formed citation records: title, first abstract section, date.

    A repeated PMID keeps its greatest ``record_no``. Columns named in ``keep``
    are carried along and grouped with the PMID.
    """
    parsed = parse_citations(records.select("record_no", "xml", *keep))
    return latest_articles(parsed, keep).drop("record_no")


# The text of every PMID element of a record, found without parsing the XML.
_PMID_TEXTS = r"<PMID[^>]*>\s*([^<]*?)\s*</PMID>"


def articles_for_ids(records: DataFrame, ids: DataFrame) -> DataFrame:
    """``extract_articles`` of only the records that can hold one of the ``pmid`` values of ``ids``.

    A text scan lists every PMID element of each record (a superset of the
    article's own id); records are joined to ``ids`` on those, parsed as XML,
    and kept where the parsed id is the one they were joined on. So a page of
    ids costs one scan plus a handful of parses instead of parsing every
    record, and ``ids`` is used once. Its other columns are carried along; an
    id listed twice gives its article twice.
    """
    keep = [c for c in ids.columns if c != "pmid"]
    wanted = ids.withColumnRenamed("pmid", "_candidate")
    named = records.select(
        "record_no",
        "xml",
        F.explode(F.array_distinct(F.regexp_extract_all("xml", F.lit(_PMID_TEXTS), 1))).alias("_candidate"),
    )
    matched = named.join(wanted, on="_candidate", how="inner")
    found = extract_articles(matched, keep=["_candidate", *keep])
    return found.where(F.col("pmid") == F.col("_candidate")).drop("_candidate")


def highlight(text: Column, terms: Sequence[str]) -> Column:
    """Wrap each case-insensitive literal occurrence of each term, in turn, in a marker span."""
    out = text
    for term in terms:
        if term is None or term == "":
            continue
        marked = literal_replacement('<span class="marked">' + term + "</span>")
        out = F.regexp_replace(out, literal_ci_pattern(term), marked)
    return out


def highlight_articles(articles: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Abstracts with every occurrence of the given terms marked, terms applied in order."""
    return articles.select("pmid", highlight(F.col("abstract"), terms).alias("abstract"))


#: Up to so many ids, a page's articles are asked for one by one, which lets the scan skip row groups.
_IDS_TO_ASK_FOR = 1000


def articles_of_page(articles: DataFrame, page: DataFrame) -> DataFrame:
    """A page's rows with their articles. A page has at most as many rows as were asked for, so it is read first."""
    rows = page.collect()
    listed = articles.sparkSession.createDataFrame(rows, page.schema)
    if len(rows) <= _IDS_TO_ASK_FOR:
        wanted = F.lit(False)
        for pmid in sorted({row["pmid"] for row in rows}):
            wanted |= F.col("pmid") == pmid
        articles = articles.where(wanted)
    return articles.join(F.broadcast(listed), "pmid")


def _documents(ids: DataFrame, articles: DataFrame | None, page: int, size: int, terms: Sequence[str], assocs: str,
               records: DataFrame | None = None) -> DataFrame:
    paged = page_pmids(ids, page, size).select("position", "pmid", "total")
    if articles is None:
        if records is None:
            raise ValueError("give either parsed articles or citation records")
        joined = articles_for_ids(records, paged)
    else:
        joined = articles_of_page(articles, paged)
    return joined.select(
        "position",
        "pmid",
        "title",
        "pubdate",
        highlight(F.col("abstract"), terms).alias("abstract"),
        F.lit(assocs).alias("assocs"),
        "total",
    )


def pair_documents(ev: DataFrame, articles: DataFrame | None, relation: str, hr: int, left: str | None,
                   right: str | None, page: int = 1, size: int = 10, records: DataFrame | None = None) -> DataFrame:
    """A page of highlighted articles for an entity pair in one relation and tier, with the total.

    ``disease_mutation`` means both the disease and the cancer branch. Names
    other than ``All`` are highlighted and joined with ``->`` in ``assocs``;
    ``total`` counts the ids whether or not an article is found. Articles come
    from a parsed ``articles`` table, or, when that is None, from citation
    ``records``, of which only those naming the page's ids are parsed.
    """
    if relation == "disease_mutation":
        ids = disease_mutation_pmids(ev, hr, left, right)
    else:
        ids = pair_pmids(ev, relation, hr, left, right)
    names = [n for n in (left, right) if n is not None and n != ALL]
    return _documents(ids, articles, page, size, names, "->".join(names), records)


def term_documents(ev: DataFrame, articles: DataFrame | None, relation: str, hr: int, term: str,
                   page: int = 1, size: int = 10, records: DataFrame | None = None) -> DataFrame:
    """A page of highlighted articles for a search term in one relation and tier, with the total.

    Articles come from ``articles`` or, when that is None, from the citation
    ``records`` naming the page's ids (see ``pair_documents``).
    """
    if relation == "disease_mutation":
        ids = disease_mutation_term_pmids(ev, hr, term)
    else:
        ids = term_pmids(ev, relation, hr, term)
    return _documents(ids, articles, page, size, [term], term, records)
