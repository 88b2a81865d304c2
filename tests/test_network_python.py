"""Gene id map, membership and first/last-line rules against plain Python over the whole input tables."""

import math
import os
import re

import pytest

from regflow.operators import network_build as nb
from regflow.sources.tables import read_input
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_id_map_matches_python(spark, folder):
    rows = sorted(read_input(spark, os.path.join(data_root(), folder), "gene_ids").collect(), key=lambda r: r["line_no"])
    want = {}
    for r in rows:
        entrez, symbol = want.get(r["ensembl"], (None, None))
        text = r["entrez"].strip() if r["entrez"] is not None else ""
        if re.fullmatch(r"[+-]?[0-9]+", text):
            entrez = str(int(text))
        want[r["ensembl"]] = (entrez, r["preferred"])
    ids = read_input(spark, os.path.join(data_root(), folder), "gene_ids")
    got = {r["ensembl_id"]: (r["entrez_id"], r["preferred"]) for r in nb.read_id_map(ids).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_membership_and_line_order_rules_match_python(spark, folder):
    raw = read_input(spark, os.path.join(data_root(), folder), "causal_results")
    lines = sorted(raw.collect(), key=lambda r: r["row_ord"])
    members, first_hazard, last_program, last_reg_hazard, first_role = set(), {}, {}, {}, {}
    for r in lines:
        members |= {(r["regulon"], t.strip()) for t in r["regulon_genes"].split(",") if t.strip()}
        first_hazard.setdefault(r["regulon"], r["hazard_ratio"])
        try:
            value = float(r["trans_program"])
            last_program[r["regulon"]] = int(value) if math.isfinite(value) else None
        except ValueError:
            last_program[r["regulon"]] = None
        last_reg_hazard[r["regulator"]] = r["hazard_ratio"]
        corr = r["spearman_r"]
        positive = corr is not None and not math.isnan(corr) and corr > 0
        first_role.setdefault((r["regulon"], r["regulator"]), "activates" if positive else "represses")
    assert {tuple(r) for r in nb.build_regulon_genes(raw).collect()} == members
    assert {r["regulon"]: (r["hazard_ratio"], r["trans_program"]) for r in nb.build_regulons(raw).collect()} == {
        k: (first_hazard[k], last_program[k]) for k in first_hazard}
    assert {r["regulator"]: r["hazard_ratio"] for r in nb.build_regulators(raw).collect()} == last_reg_hazard
    assert {(r["regulon"], r["regulator"]): r["regulator_role"] for r in nb.build_regulator_edges(raw).collect()} == first_role


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_genes_from_membership_equal_genes_from_results(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    raw = read_input(spark, data_dir, "causal_results")
    id_map = nb.read_id_map(read_input(spark, data_dir, "gene_ids"))
    direct = {tuple(r) for r in nb.build_genes(raw, id_map).collect()}
    via_members = {tuple(r) for r in nb.genes_of_members(nb.build_regulon_genes(raw), id_map).collect()}
    assert direct == via_members
