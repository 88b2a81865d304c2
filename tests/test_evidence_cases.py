"""Evidence parsing, facts, ids and literature lookups on small hand-built files."""

import pytest

from regflow import schemas
from regflow.operators import evidence as e
from regflow.operators import literature as lit
from tests.conftest import frame

LINES = "file_name string, line_no bigint, line string"


def _facts(spark, rows):
    return e.build_evidence(e.read_evidence_files(frame(spark, rows, LINES)))


def _fact_set(df):
    return sorted(tuple(r) for r in df.select(*e.FACT_COLUMNS).collect())


def test_a_line_gives_the_distinct_product_of_its_sides(spark):
    rows = [("ev/Mut_MM_HR_3.txt", 0, "PMIDs\tSource\tMutations\tDisease"),
            ("ev/Mut_MM_HR_3.txt", 1, '1|2|2|\tx\tX or Y\t"A or B"')]
    facts = _fact_set(_facts(spark, rows))
    assert len(facts) == 8
    assert ("disease_mutation", 3, "A", "X", "1") in facts and ("disease_mutation", 3, "B", "Y", "2") in facts


def test_cell_forms_per_relation(spark):
    rows = [
        ("ev/Mut_Drugs_Raw_HR_2.txt", 0, "Mutation\tDrugs\tPMIDs"),
        ("ev/Mut_Drugs_Raw_HR_2.txt", 1, " KRAS \t\" d1 or  d2\"\t7'] | 8"),
        ("ev/Regulator_MM_HR_2.txt", 0, "Regulator\tDisease\tPMIDs"),
        ("ev/Regulator_MM_HR_2.txt", 1, "A or B\t\"Multiple myeloma\"\t 9 |"),
        ("ev/Mut_Regulators_Raw_HR_4.txt", 0, "Mutation\tRegulators\tPMIDs\tSource"),
        ("ev/Mut_Regulators_Raw_HR_4.txt", 1, "t(4;14)\t NSD2 or  or MYC \t5\tsrc"),
    ]
    assert _fact_set(_facts(spark, rows)) == [
        ("disease_regulator", 2, "Multiple myeloma", "A or B", "9"),
        ("mutation_drug", 2, "KRAS", " d1", "7"),
        ("mutation_drug", 2, "KRAS", " d1", "8"),
        ("mutation_drug", 2, "KRAS", " d2", "7"),
        ("mutation_drug", 2, "KRAS", " d2", "8"),
        ("mutation_regulator", 4, "t(4;14)", "MYC", "5"),
        ("mutation_regulator", 4, "t(4;14)", "NSD2", "5"),
    ]


def test_rejected_lines_name_the_first_missing_part(spark):
    rows = [
        ("ev/Regulon_MM_HR_5.txt", 0, "Disease\tRegulon\tPMIDs"),
        ("ev/Regulon_MM_HR_5.txt", 1, ""),
        ("ev/Regulon_MM_HR_5.txt", 2, "# a comment"),
        ("ev/Regulon_MM_HR_5.txt", 3, '""\tR-1\t1'),
        ("ev/Regulon_MM_HR_5.txt", 4, '"MM"\t \t1'),
        ("ev/Regulon_MM_HR_5.txt", 5, '"MM"\tR-1\t |'),
        ("ev/Regulon_MM_HR_5.txt", 6, '"MM"\tR-1'),
        ("ev/Regulon_MM_HR_5.txt", 7, '"MM"\tR-1\t4'),
    ]
    # Lines of a file with no header line and of a file that is not an evidence file give no fact either.
    rows += [("ev/Regulon_MM_HR_6.txt", 1, '"MM"\tR-1\t4'), ("ev/notes.txt", 0, "a\tb"), ("ev/notes.txt", 1, "x\ty")]
    got = sorted((r["file_name"][-6:], r["line_no"], r["reason"])
                 for r in e.reject_evidence_lines(frame(spark, rows, LINES)).collect())
    assert got == [("_5.txt", 1, "no_tab"), ("_5.txt", 2, "no_tab"), ("_5.txt", 3, "no_left"), ("_5.txt", 4, "no_right"),
                   ("_5.txt", 5, "no_pmid"), ("_5.txt", 6, "no_pmid"), ("_6.txt", 1, "no_left"),
                   ("es.txt", 1, "no_left")]
    assert _fact_set(_facts(spark, rows)) == [("disease_regulon", 5, "MM", "R-1", "4")]


def test_new_facts_compare_cleaned_pmids(spark):
    stored = frame(spark, [("mutation_drug", 2, "KRAS", "d1", "7")], schemas.EVIDENCE)
    rows = [("ev/Mut_Drugs_Raw_HR_2.txt", 0, "Mutation\tDrugs\tPMIDs"),
            ("ev/Mut_Drugs_Raw_HR_2.txt", 1, "KRAS\t\"d1\"\t7']|8")]
    assert _fact_set(e.new_evidence(stored, _facts(spark, rows))) == [("mutation_drug", 2, "KRAS", "d1", "8")]


def test_entity_ids_never_change_and_continue_after_the_maximum(spark):
    facts = frame(spark, [("cancer_mutation", 2, "Myeloma", "t(4;14)", "1"),
                          ("disease_mutation", 2, "MGUS", "KRAS", "1"),
                          ("mutation_drug", 2, "KRAS", "d2", "2"),
                          ("mutation_drug", 2, "KRAS", "D1", "2")], schemas.EVIDENCE)
    fresh = {(r["kind"], r["name"]): r["id"] for r in e.upsert_entities(None, facts).collect()}
    assert fresh == {("cancer", "Myeloma"): 1, ("disease", "MGUS"): 1, ("mutation", "KRAS"): 1,
                     ("mutation", "t(4;14)"): 2, ("drug", "D1"): 1, ("drug", "d2"): 2}
    stored = frame(spark, [("drug", "d2", 5), ("mutation", "zz", 9)], schemas.ENTITIES)
    again = {(r["kind"], r["name"]): r["id"] for r in e.upsert_entities(stored, facts).collect()}
    assert again[("drug", "d2")] == 5 and again[("drug", "D1")] == 6
    assert again[("mutation", "KRAS")] == 10 and again[("mutation", "t(4;14)")] == 11 and again[("mutation", "zz")] == 9


FACTS = [
    ("disease_mutation", 2, "Multiple myeloma", "t(4;14)", "10"),
    ("disease_mutation", 2, "MGUS", "t(4;14)", "11"),
    ("disease_mutation", 2, "Multiple myeloma", "KRAS", "12"),
    ("cancer_mutation", 2, "Multiple myeloma", "T(4;14)", "10"),
    ("cancer_mutation", 2, "Lung cancer", "t(4;14)", "13"),
    ("disease_regulator", 2, "Multiple myeloma", "NSD2", "14"),
    ("disease_regulon", 2, "Multiple myeloma", "R-1", "15"),
    ("disease_regulon", 2, "MGUS", "R-1", "16"),
    ("mutation_regulator", 2, "t(4;14)", "NSD2", "17"),
    ("mutation_drug", 2, "t(4;14)", "d1", "18"),
    ("mutation_drug", 2, "KRAS", "d1", "19"),
    ("mutation_drug", 3, "t(4;14)", "d9", "20"),
]


@pytest.fixture()
def ev(spark):
    return frame(spark, FACTS, schemas.EVIDENCE)


def _names(df):
    return [r["name"] for r in df.orderBy("position").collect()]


def test_facets_narrow_only_their_own_relations(ev):
    assert _names(lit.disease_facet(ev, 2, mutation="kras")) == ["MGUS", "Multiple myeloma"]
    assert _names(lit.disease_facet(ev, 2, mutation="All")) == ["Lung cancer", "MGUS", "Multiple myeloma"]
    assert _names(lit.mutation_facet(ev, 2, disease="mgus")) == ["KRAS", "t(4;14)"]
    assert _names(lit.regulator_facet(ev, 2, disease="All Cancers", mutation="kras")) == ["NSD2"]
    assert _names(lit.regulon_facet(ev, 2)) == ["R-1", "R-1"]
    assert sorted(r["name"] for r in lit.drug_facet(ev, 2).collect()) == ["d1", "d1"]


def test_article_lookups_and_wildcards(ev):
    assert sorted(r["pmid"] for r in lit.pair_pmids(ev, "mutation_drug", 2, "All", "D1").collect()) == ["18", "19"]
    got = sorted(tuple(r) for r in lit.disease_mutation_pmids(ev, 2, "Multiple myeloma", "t(4;14)").collect())
    assert got == [(1, "10"), (2, "10")]
    got = sorted(tuple(r) for r in lit.disease_mutation_pmids(ev, 2, "All myelomas", "t(4;14)").collect())
    assert got == [(1, "10"), (1, "11")]
    assert sorted(r["pmid"] for r in lit.term_pmids(ev, "mutation_regulator", 2, "nsd2").collect()) == ["17"]
    got = sorted(tuple(r) for r in lit.disease_mutation_term_pmids(ev, 2, "T(4;14)").collect())
    assert got == [(1, "10"), (1, "11"), (2, "10"), (2, "13")]


def test_counts_agree_with_the_lookups(ev):
    (counts,) = lit.term_counts(ev, 2, "t(4;14)").collect()
    assert tuple(counts) == (4, 0, 0, 1, 1)
    (pair,) = lit.pair_counts(ev, 2, disease="Multiple myeloma", mutation="t(4;14)").collect()
    assert tuple(pair) == (2, 1, 1, 1, 1)
    table = {(r["hr"], r["term"]): tuple(r)[2:] for r in lit.all_term_counts(ev).collect()}
    assert table[(2, "t(4;14)")] == (4, 0, 0, 1, 1)
    assert table[(3, "t(4;14)")] == (0, 0, 0, 0, 1)


def test_paging_rules(spark):
    ids = frame(spark, [(str(i),) for i in (3, 20, 100)], "pmid string")
    assert len(lit.page_pmids(ids, 9, 5).collect()) == 3
    six = frame(spark, [(1, str(i)) for i in range(6)], "branch int, pmid string")
    assert lit.page_pmids(six, 3, 5).collect() == []
    page = lit.page_pmids(six, 2, 5).collect()
    assert [(r["position"], r["pmid"], r["total"]) for r in page] == [(6, "5", 6)]
    order = frame(spark, [(2, "1"), (1, "100"), (1, "9"), (1, "x")], "branch int, pmid string")
    assert [r["pmid"] for r in lit.page_pmids(order, 1, 10).orderBy("position").collect()] == ["x", "9", "100", "1"]
    with pytest.raises(ValueError):
        lit.page_pmids(ids, 0, 5)


def test_indexes_hold_sorted_distinct_values(ev):
    idx = {(r["hr"], r["relation"], r["kind"], r["name"]): r["pmids"] for r in e.entity_index(ev).collect()}
    assert idx[(2, "disease_mutation", "disease", "Multiple myeloma")] == ["10", "12"]
    art = {(r["hr"], r["pmid"]): r for r in e.article_index(ev).collect()}
    assert art[(2, "10")]["mutations"] == ["T(4;14)", "t(4;14)"] and art[(2, "10")]["cancers"] == ["Multiple myeloma"]
    assert art[(2, "10")]["drugs"] == []
    voc = {(r["kind"], r["name"]): r["position"] for r in e.vocabularies(ev).collect()}
    assert voc[("drug", "d1")] == 1 and voc[("drug", "d9")] == 2


def test_a_blank_regulator_after_a_good_row_gives_no_fact(spark):
    rows = [("ev/Regulator_MM_HR_2.txt", 0, "Disease\tRegulator\tPMIDs"),
            ("ev/Regulator_MM_HR_2.txt", 1, '"MM"\tNSD2\t1'),
            ("ev/Regulator_MM_HR_2.txt", 2, '"MM"\t  \t2')]
    assert _fact_set(_facts(spark, rows)) == [("disease_regulator", 2, "MM", "NSD2", "1")]


def test_a_drug_filter_matching_nothing_keeps_the_other_relations(ev):
    assert _names(lit.mutation_facet(ev, 2, drug="no-such-drug")) == ["KRAS", "t(4;14)"]
