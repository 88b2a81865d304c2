"""Evidence facts and rejected lines against a plain-Python parser over the whole input tables."""

import os
import re

import pytest

from regflow.operators import evidence as e
from regflow.sources.tables import read_input
from tests.conftest import data_root

STEMS = {
    "Mut_Cancer_HR": ("cancer_mutation", "Disease", "quoted", ("Mutation", "Mutations"), "single"),
    "Mut_MM_HR": ("disease_mutation", "Disease", "quoted", ("Mutation", "Mutations"), "list"),
    "Regulator_MM_HR": ("disease_regulator", "Disease", "quoted", ("Regulator", "Regulators"), "single"),
    "Regulon_MM_HR": ("disease_regulon", "Disease", "quoted", ("Regulon",), "single"),
    "Mut_Regulators_Raw_HR": ("mutation_regulator", "Mutation", "single", ("Regulator", "Regulators"), "list"),
    "Mut_Drugs_Raw_HR": ("mutation_drug", "Mutation", "single", ("Drugs",), "quoted"),
}


def _tokens(cell, form):
    if cell is None:
        return set()
    if form == "single":
        parts = [cell.strip()]
    elif form == "list":
        parts = [t.strip() for t in cell.split(" or ")]
    else:
        parts = cell.strip('"').split(" or ")
    return {t for t in parts if t.strip()}


def _python_evidence(rows):
    headers = {}
    for name, line_no, line in rows:
        if line_no == 0:
            headers[name] = [c.strip() for c in line.split("\t")]
    facts, rejects = set(), set()
    for name, line_no, line in rows:
        m = re.search(r"([^/]+)_([0-9]+)\.[^./]*$", name)
        if line_no == 0:
            continue
        if "\t" not in line:
            rejects.add((name, line_no, "no_tab"))
            continue
        if name not in headers or not m or m.group(1) not in STEMS:
            rejects.add((name, line_no, "no_left"))
            continue
        relation, left_h, left_form, right_hs, right_form = STEMS[m.group(1)]
        cells, header = line.split("\t"), headers[name]

        def cell(*names):
            for h in names:
                if h in header:
                    i = header.index(h)
                    return cells[i] if i < len(cells) else None
            return None

        pmid_cell = cell("PMIDs")
        if pmid_cell is not None and relation == "mutation_drug":
            pmid_cell = pmid_cell.replace("']", "")
        lefts, rights = _tokens(cell(left_h), left_form), _tokens(cell(*right_hs), right_form)
        pmids = {p.strip() for p in pmid_cell.split("|")} - {""} if pmid_cell is not None else set()
        if not lefts or not rights or not pmids:
            reason = "no_left" if not lefts else "no_right" if not rights else "no_pmid"
            rejects.add((name, line_no, reason))
        hr = int(m.group(2))
        facts |= {(relation, hr, lt, rt, p) for lt in lefts for rt in rights for p in pmids}
    return facts, rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_and_rejects_match_a_python_parser(spark, folder):
    lines = read_input(spark, os.path.join(data_root(), folder), "evidence_lines")
    want_facts, want_rejects = _python_evidence([tuple(r) for r in lines.collect()])
    got_facts = {tuple(r) for r in e.build_evidence(e.read_evidence_files(lines)).collect()}
    got_rejects = {tuple(r) for r in e.reject_evidence_lines(lines).collect()}
    assert got_facts == want_facts
    assert got_rejects == want_rejects
