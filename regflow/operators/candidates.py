"""The network beside the literature: candidate drugs, support of causal links, and names found in articles."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.functions.text import nan_to_null, strip_ws
from regflow.operators.evidence import entity_sides
from regflow.session import fresh_dir


def _plain(name: str) -> Column:
    """A name without surrounding white space, in lower case."""
    return F.lower(strip_ws(name))


def drug_candidates(flows: DataFrame, annotations: DataFrame, facts: DataFrame) -> DataFrame:
    """Drugs of each mutation: those enriched in the regulons it drives, and those that articles link to it.

    Names are compared without surrounding white space and in lower case. A
    pair that only one side knows has 0 on the other.
    """
    driven = flows.select(_plain("mutation").alias("mutation"), "regulon", nan_to_null("hazard_ratio").alias("hazard_ratio")).distinct()
    enriched = annotations.where("kind = 'drug'").select("regulon", _plain("name").alias("drug")).distinct()
    network = driven.join(enriched, "regulon").where("mutation <> '' AND drug <> ''").groupBy("mutation", "drug").agg(
        F.count(F.lit(1)).alias("num_regulons"), F.max("hazard_ratio").alias("max_hazard_ratio"))
    linked = facts.where("relation = 'mutation_drug'").select(
        _plain("left_name").alias("mutation"), _plain("right_name").alias("drug"), "pmid").distinct()
    literature = linked.where("mutation <> '' AND drug <> ''").groupBy("mutation", "drug").agg(F.count("pmid").alias("num_pmids"))
    return network.join(literature, ["mutation", "drug"], "full").select(
        "mutation", "drug", F.coalesce("num_regulons", F.lit(0)).alias("num_regulons"), "max_hazard_ratio",
        F.coalesce("num_pmids", F.lit(0)).alias("num_pmids"),
    )


def edge_evidence(flows: DataFrame, facts: DataFrame) -> DataFrame:
    """Articles behind each mutation -> regulator link of the causal flows; links without any have 0 and no tiers.

    A fact supports a link if it names the mutation, and the regulator by its
    symbol or id, in any case.
    """
    spark = flows.sparkSession
    location = fresh_dir(spark, "edge_evidence")
    # Flows are stored before they are counted, so that a task never holds their joins and their counts together.
    # The edges, far fewer, are read twice below.
    flows.select("mutation", "regulator", "regulator_preferred", "regulon").write.parquet(f"{location}/flows")
    spark.read.parquet(f"{location}/flows").distinct().groupBy("mutation", "regulator", "regulator_preferred").agg(
        F.count(F.lit(1)).alias("num_regulons")).write.parquet(f"{location}/edges")
    edges = spark.read.parquet(f"{location}/edges")
    links = facts.where("relation = 'mutation_regulator'").select(
        F.lower("left_name").alias("_left"), F.lower("right_name").alias("_right"), "hr", "pmid").distinct()
    names = F.array_distinct(F.array(F.lower("regulator_preferred"), F.lower("regulator")))
    support = edges.select("*", F.lower("mutation").alias("_left"), F.explode(names).alias("_right")).join(
        links, ["_left", "_right"]).select(*edges.columns, "hr", "pmid")
    # Each edge is there once without an article, so those that no article supports stay.
    return support.unionByName(edges, allowMissingColumns=True).groupBy(*edges.columns).agg(
        F.count_distinct("pmid").alias("num_pmids"), F.sort_array(F.collect_set("hr")).alias("tiers"))


# Diseases or drugs whose counts are kept together, and rows of articles counted in one group.
_BLOCK_NAMES = 4096
_BLOCK_ROWS = 250_000

# Kinds of rows in a group: names in an article beside a mutation, and all mutations of a name, whatever the article.
_DISEASE, _DRUG, _DISEASE_LINK, _DRUG_LINK = range(4)
# Pairs of articles and names that are looked at together.
_CHUNK = 4096


def _linked_names(mutation: np.ndarray, name: np.ndarray, mutations: int, names: int) -> np.ndarray:
    """One row of bits per mutation, with a bit for each name that is linked to it."""
    width = -(-names // 8)
    bits = np.zeros(mutations * width, dtype=np.uint8)
    np.bitwise_or.at(bits, mutation * width + name // 8, (128 >> name % 8).astype(np.uint8))
    return bits.reshape(mutations, width)


def _by_article(rows: pd.DataFrame, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name and article of each pair of the two, sorted, and the bits of all names linked to any of its mutations."""
    rows = rows.sort_values(["name", "pmid"])
    name, pmid = rows["name"].to_numpy(), rows["pmid"].to_numpy()
    starts = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | (pmid[1:] != pmid[:-1])][: len(rows)])
    mutation, ends = rows["mutation"].to_numpy(), np.r_[starts[1:], len(rows)]
    bits = [np.bitwise_or.reduceat(linked[mutation[starts[i]:ends[min(i + _CHUNK, len(starts)) - 1]]], starts[i:i + _CHUNK] - starts[i], axis=0)
            for i in range(0, len(starts), _CHUNK)]
    return name[starts], pmid[starts], np.concatenate(bits) if bits else linked[:0]


def _count_by_name(name: np.ndarray, bits: np.ndarray, names: int, others: int) -> np.ndarray:
    """For each name and each other one, in how many of the name's articles the other's bit is set."""
    counts = np.zeros((names, others), dtype=np.int64)
    for i in range(0, len(name), _CHUNK):
        part = name[i:i + _CHUNK]
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(part)]):
            counts[part[start]] += np.unpackbits(bits[i + start:i + end], axis=1, count=others).sum(axis=0, dtype=np.int32)
    return counts


def _count_articles(rows: pd.DataFrame) -> pd.DataFrame:
    """Count a group's articles for each disease and drug: those of the disease, of the drug, and of both."""
    rows = rows.assign(mutation=pd.factorize(rows["mutation"])[0], pmid=pd.factorize(rows["pmid"])[0])
    of_disease = rows["kind"].isin([_DISEASE, _DISEASE_LINK])
    sides, names, linked = [], [], []
    for side in (rows[of_disease], rows[~of_disease]):
        codes, found = pd.factorize(side["name"])
        side = side.assign(name=codes)
        links = side[side["kind"].isin([_DISEASE_LINK, _DRUG_LINK])]
        sides.append(side[side["kind"].isin([_DISEASE, _DRUG])])
        names.append(found)
        linked.append(_linked_names(links["mutation"].to_numpy(), links["name"].to_numpy(), rows["mutation"].max() + 1, len(found)))
    num_diseases, num_drugs = map(len, names)
    disease, disease_pmid, drug_bits = _by_article(sides[0], linked[1])
    drug, drug_pmid, disease_bits = _by_article(sides[1], linked[0])
    of_diseases = _count_by_name(disease, drug_bits, num_diseases, num_drugs)
    of_drugs = _count_by_name(drug, disease_bits, num_drugs, num_diseases).T

    common = np.zeros(num_diseases * num_drugs, dtype=np.int64)
    order = np.argsort(drug_pmid, kind="stable")
    first, last = (np.searchsorted(drug_pmid[order], disease_pmid, side) for side in ("left", "right"))
    for i in range(0, len(disease), _CHUNK):
        size = (last - first)[i:i + _CHUNK]
        left = np.repeat(np.arange(i, i + len(size)), size)
        right = order[np.arange(len(left)) + np.repeat(first[i:i + _CHUNK] - np.cumsum(size) + size, size)]
        a, b = disease[left], drug[right]
        both = (drug_bits[left, b // 8] >> (7 - b % 8)) & (disease_bits[right, a // 8] >> (7 - a % 8)) & 1
        np.add.at(common, a * num_drugs + b, both.astype(np.int64))
    at = np.flatnonzero((of_diseases > 0) | (of_drugs > 0))  # both lie disease by disease
    return pd.DataFrame({
        "disease": np.asarray(names[0], dtype=object)[at // max(num_drugs, 1)], "drug": np.asarray(names[1], dtype=object)[at % max(num_drugs, 1)],
        "num_disease_pmids": of_diseases.ravel()[at], "num_drug_pmids": of_drugs.ravel()[at], "num_common_pmids": common[at]})


def disease_drugs(facts: DataFrame) -> DataFrame:
    """Drugs for each disease or cancer through the mutations that the literature links to both.

    ``num_disease_pmids`` counts the articles that link the disease to the
    shared mutations, ``num_drug_pmids`` those that link the drug to them, and
    ``num_common_pmids`` those that do both. Names are compared without
    surrounding white space and in lower case; blank ones are dropped.

    A frequent mutation links most diseases, drugs and articles, so a row for
    each three of them would be far too many. The articles are dealt into
    blocks instead, and each block counts its own for many pairs at once.
    """
    spark = facts.sparkSession
    of_drug = F.col("relation") == "mutation_drug"
    rows = facts.where(F.col("relation").isin("disease_mutation", "cancer_mutation", "mutation_drug")).select(
        F.when(of_drug, _DRUG).otherwise(_DISEASE).alias("kind"), F.when(of_drug, _plain("right_name")).otherwise(_plain("left_name")).alias("name"),
        F.when(of_drug, _plain("left_name")).otherwise(_plain("right_name")).alias("mutation"), "pmid")
    location = fresh_dir(spark, "disease_drugs") + "/links"
    rows.where("name <> '' AND mutation <> ''").distinct().write.parquet(location)
    articles = spark.read.parquet(location)
    links = articles.select("kind", "name", "mutation").distinct()
    shared = links.where(F.col("kind") == _DISEASE).select(F.col("name").alias("disease"), "mutation").join(
        links.where(F.col("kind") == _DRUG).select(F.col("name").alias("drug"), "mutation"), "mutation")

    names = dict(links.groupBy("kind").agg(F.count_distinct("name")).collect())
    blocks = {kind: -(-names.get(kind, 1) // _BLOCK_NAMES) for kind in (_DISEASE, _DRUG)}
    article_blocks = -(-articles.count() // _BLOCK_ROWS) or 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(df: DataFrame, article_block: Column) -> DataFrame:
        """Each name in its own block, beside every block of the other side."""
        return reduce(DataFrame.unionByName, (
            df.where(F.col("kind") == kind).withColumn(own, F.pmod(F.xxhash64("name"), F.lit(blocks[kind])).cast("int"))
            .withColumn(other, every(blocks[1 - kind])).withColumn("article_block", article_block)
            for kind, own, other in ((_DISEASE, "disease_block", "drug_block"), (_DRUG, "drug_block", "disease_block"))))

    grouped = dealt(articles, F.pmod(F.xxhash64("pmid"), F.lit(article_blocks)).cast("int")).unionByName(
        dealt(links, every(article_blocks)).withColumns({"kind": F.col("kind") + 2, "pmid": F.lit(None).cast("string")}))
    pairs, counts = ["disease", "drug"], ["num_disease_pmids", "num_drug_pmids", "num_common_pmids"]
    counted = grouped.groupBy("disease_block", "drug_block", "article_block").applyInPandas(
        _count_articles, "disease string, drug string, " + ", ".join(f"{name} bigint" for name in counts))
    return shared.groupBy(*pairs).agg(F.count("*").alias("num_mutations")).join(
        counted.groupBy(*pairs).agg(*(F.sum(name).alias(name) for name in counts)), pairs).select(*pairs, "num_mutations", *counts)


# A word, or a single sign.
_PIECE = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}\s]"


def _pieces(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_PIECE), 0))


def _occurs(name: str, text: str) -> Column:
    """Whether a name stands in a text with no letter or digit directly before or after it."""
    quoted = F.replace(F.col(name), F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])\Q"), quoted, F.lit(r"\E(?![\p{L}\p{Nd}])"))
    return F.coalesce(F.col(text).contains(F.col(name)) & F.regexp_like(F.col(text), pattern), F.lit(False))


def tag_articles(articles: DataFrame, facts: DataFrame) -> DataFrame:
    """Entity names of the evidence that occur in article titles and abstracts, and whether a fact links the two.

    Wherever a name occurs, its words are whole words of the text. So each name
    is looked up by its longest word (or sign), and only the articles with that
    word are searched for the whole name. ``articles`` is read twice.
    """
    sides = entity_sides(facts).select("pmid", "kind", "name").distinct()
    names = sides.select("kind", "name").distinct().withColumn("wanted", _plain("name"))
    longest = F.array_max(F.transform(_pieces(F.col("wanted")), lambda p: F.struct(F.length(p).alias("length"), p.alias("piece"))))
    keyed = names.select("wanted").distinct().select("wanted", longest["piece"].alias("piece"))

    texts = articles.select("pmid", F.lower("title").alias("title"), F.lower("abstract").alias("abstract"))
    words = texts.select("pmid", F.explode(_pieces(F.concat_ws(" ", "title", "abstract"))).alias("piece"))
    found = words.join(keyed, "piece").select("pmid", "wanted").join(texts, "pmid").select(
        "pmid", "wanted", _occurs("wanted", "title").alias("in_title"), _occurs("wanted", "abstract").alias("in_abstract")
    ).where("in_title OR in_abstract")
    return found.join(names, "wanted").join(sides.withColumn("_known", F.lit(True)), ["pmid", "kind", "name"], "left").select(
        "pmid", "kind", "name", "in_title", "in_abstract", F.coalesce("_known", F.lit(False)).alias("in_evidence")
    )
