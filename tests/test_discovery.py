"""Survival tests, article tags and model comparison against plain Python."""

import math
import os
import re
import random
from collections import defaultdict

import pytest

from regflow.operators import candidates
from regflow.operators.candidates import disease_drugs, tag_articles
from regflow.operators.model_changes import compare_models
from regflow.plans.literature_jobs import articles, facts, vocabularies_job
from regflow.plans.model import NetworkModel
from regflow.sources.tables import read_input
from tests.conftest import frame


def largest_output(plan, metric="numOutputRows"):
    """The most rows that any step of an executed plan gave, or the greatest value of another metric."""
    steps, most = [plan], 0
    while steps:
        step = steps.pop()
        metrics = step.metrics()
        if metrics.contains(metric):
            most = max(most, metrics.apply(metric).value())
        name = step.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            steps.append(step.executedPlan())
        elif name.endswith("QueryStageExec"):
            steps.append(step.plan())
        children = step.children()
        steps += [children.apply(i) for i in range(children.size())]
    assert most > 0
    return most


def log_rank(members, patients):
    """Each regulon's row by the textbook sums over event times."""
    known = {p: (t, s) for p, t, s in patients if t is not None and math.isfinite(t) and s in (0, 1)}
    by_regulon = defaultdict(set)
    for regulon, patient in members:
        if patient in known:
            by_regulon[regulon].add(patient)
    rows = {}
    for regulon, own in by_regulon.items():
        expected = variance = 0.0
        for time in {t for t, s in known.values() if s == 1}:
            n = sum(t >= time for t, _ in known.values())
            n1 = sum(known[p][0] >= time for p in own)
            d = sum(t == time and s == 1 for t, s in known.values())
            expected += d * n1 / n
            variance += d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1) if n > 1 else 0
        observed = sum(known[p][1] for p in own)
        chi = (observed - expected) ** 2 / variance if variance else None
        rows[regulon] = (len(own), observed, expected, variance, chi, None if chi is None else math.erfc(math.sqrt(chi / 2)))
    return rows


def check_log_rank(members, patients, result):
    got = {r[0]: tuple(r)[1:] for r in result.collect()}
    want = log_rank([tuple(r) for r in members.collect()], [tuple(r) for r in patients.select("patient", "pfs_survival", "pfs_status").collect()])
    assert got.keys() == want.keys()
    for regulon, row in want.items():
        for own, right in zip(got[regulon], row):
            assert (own is None) == (right is None), regulon
            assert right is None or own == pytest.approx(right, rel=1e-7, abs=1e-10), regulon


def occurs(name, text):
    return any(
        not (m.start() and text[m.start() - 1].isalnum()) and not text[m.end():m.end() + 1].isalnum()
        for m in re.finditer(f"(?={re.escape(name)})", text) for m in [re.compile(re.escape(name)).match(text, m.start())]
    )


def tags(article_rows, names, known):
    rows = set()
    for pmid, title, abstract in article_rows:
        texts = [(t or "").lower() for t in (title, abstract)]
        for kind, name in names:
            wanted = name.strip().lower()
            found = [wanted in t and occurs(wanted, t) for t in texts]
            if any(found):
                rows.add((pmid, kind, name, *found, (pmid, kind, name) in known))
    return rows


def test_tags_at_the_edges_of_names(spark):
    fact_rows = [("mutation_drug", 2, left, right, pmid) for left, right, pmid in [
        ("MYC", "Drug.X*", "1"), ("myc", " a\\Eb ", "9"), ("t(4;14)", "--", "2"), ("Émile", "multiple myeloma", "3")]]
    facts_df = spark.createDataFrame(fact_rows, "relation string, hr int, left_name string, right_name string, pmid string")
    texts = [("1", "(myc) and MYCN", "MYC-AS1 drug.x*"), ("2", "MYCN only", None), ("3", "Multiple", "myeloma émile"),
             ("4", "xt(4;14) T(4;14)!", "a\\eb --- drugyx*"), ("5", None, "")]
    articles_df = spark.createDataFrame(texts, "pmid string, title string, abstract string")
    names = [(k, n) for f in fact_rows for k, n in (("mutation", f[2]), ("drug", f[3]))]
    known = {(f[4], k, n) for f in fact_rows for k, n in (("mutation", f[2]), ("drug", f[3]))}
    got = {tuple(r) for r in tag_articles(articles_df, facts_df).collect()}
    assert got == tags(texts, names, known)
    assert ("1", "mutation", "MYC", True, True, True) in got and ("4", "drug", "--", False, True, False) in got


def model(spark, regulons, edges, genes, mutations):
    return NetworkModel(stored={
        "regulons": spark.createDataFrame(regulons, "regulon string, hazard_ratio double, trans_program int"),
        "regulator_edges": spark.createDataFrame(edges, "regulon string, regulator string, regulator_role string"),
        "regulon_genes": spark.createDataFrame(genes, "regulon string, ensembl_id string"),
        "mutation_edges": spark.createDataFrame(mutations, "row_ord long, regulon string, mutation string, regulator string, mutation_role string"),
    })


def test_model_changes(spark):
    old = model(spark, [("r1", math.nan, None), ("r2", 1.0, 3), ("r3", 1.0, 3)], [("r1", "g", "activates")], [("r1", "x"), ("r1", "y")],
                [(1, "r1", "m", "g", "up"), (2, "r1", "m", "g", "up"), (3, "r1", "n", "g", "up")])
    new = model(spark, [("r1", math.nan, None), ("r2", 1.0, None), ("r4", 1.0, 3)], [("r1", "g", "represses")], [("r1", "y"), ("r1", "z")],
                [(7, "r1", "m", "g", "up"), (8, "r1", "n", "g", "up"), (9, "r1", "n", "g", "down")])
    want = {
        ("regulons", "r2", None, None, None, "changed"), ("regulons", "r3", None, None, None, "removed"),
        ("regulons", "r4", None, None, None, "added"), ("regulator_edges", "r1", None, "g", None, "changed"),
        ("regulon_genes", "r1", None, None, "x", "removed"), ("regulon_genes", "r1", None, None, "z", "added"),
        ("mutation_edges", "r1", "n", "g", None, "changed"),
    }
    assert {tuple(r) for r in compare_models(old, new).collect()} == want
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in compare_models(new, old).collect()} == {(*r[:-1], swapped[r[-1]]) for r in want}
    assert compare_models(old, old).count() == 0


@pytest.mark.parametrize("relations", [("disease_mutation", "cancer_mutation", "mutation_drug"), ("disease_mutation",), ("mutation_drug",)])
def test_disease_drugs_counted_in_blocks(spark, monkeypatch, relations):
    monkeypatch.setattr(candidates, "_BLOCK_NAMES", 5)
    monkeypatch.setattr(candidates, "_BLOCK_ROWS", 150)
    monkeypatch.setattr(candidates, "_CHUNK", 7)
    rng = random.Random(4)
    rows = []
    for _ in range(900):
        relation, mutation = rng.choice(relations), f"m{int(rng.expovariate(0.3))}"
        name = f"{relation[0]}{rng.randrange(14)}"
        sides = (mutation, name) if relation == "mutation_drug" else (name, mutation)
        rows.append((relation, 2, *sides, str(int(rng.expovariate(0.02)))))
    of = {"disease": defaultdict(set), "drug": defaultdict(set)}
    for relation, _, left, right, pmid in rows:
        of["drug" if relation == "mutation_drug" else "disease"][right if relation == "mutation_drug" else left].add(
            (left if relation == "mutation_drug" else right, pmid))
    expected = set()
    for disease, a in of["disease"].items():
        for drug, b in of["drug"].items():
            if shared := {m for m, _ in a} & {m for m, _ in b}:
                left, right = ({pmid for m, pmid in side if m in shared} for side in (a, b))
                expected.add((disease, drug, len(shared), len(left), len(right), len(left & right)))
    facts = spark.createDataFrame(rows, "relation string, hr int, left_name string, right_name string, pmid string")
    found = [tuple(row) for row in disease_drugs(facts).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_disease_drugs_make_no_row_per_disease_drug_and_article(spark):
    """One mutation with 3,000 articles and 3,000 drugs: 9 million rows if each article met each drug."""
    facts = spark.range(3000).selectExpr(
        "explode(array('disease_mutation', 'mutation_drug')) AS relation", "2 AS hr", "id").selectExpr(
        "relation", "hr", "if(relation = 'mutation_drug', 'm', 'd') AS left_name",
        "if(relation = 'mutation_drug', concat('drug', id), 'm') AS right_name", "cast(id AS string) AS pmid")
    result = disease_drugs(facts)
    assert {tuple(row)[2:] for row in result.collect()} == {(1, 3000, 1, 1)}
    plan = result._jdf.queryExecution().executedPlan()
    assert largest_output(plan) <= 20_000


def test_edge_evidence_counts_flows_apart_from_their_joins(spark):
    flows = frame(spark, [("M1", "G1", "SYM", "R1"), ("M1", "G1", "SYM", "R1"), ("M1", "G1", "SYM", "R2"), ("M2", "G2", "G2", "R1"), (None, "G2", "G2", "R3")],
                  "mutation string, regulator string, regulator_preferred string, regulon string")
    # Article 7 names the regulator by its symbol and by its id; it counts once.
    facts = frame(spark, [("mutation_regulator", 3, "m1", "sym", "7"), ("mutation_regulator", 2, "M1", "g1", "7"), ("mutation_regulator", 3, "M1", "SYM", "8"),
                          ("mutation_regulator", 2, "M1", "G2", "9"), ("mutation_drug", 2, "M2", "G2", "9")],
                  "relation string, hr int, left_name string, right_name string, pmid string")
    result = candidates.edge_evidence(flows, facts)
    assert {tuple(row)[:5]: row["tiers"] for row in result.collect()} == {
        ("M1", "G1", "SYM", 2, 2): [2, 3], ("M2", "G2", "G2", 1, 0): [], (None, "G2", "G2", 1, 0): []}
    # The flows, each with its regulon, are no part of the last steps.
    assert "regulon#" not in result._jdf.queryExecution().executedPlan().toString()
