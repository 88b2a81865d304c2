"""Model building and network queries on small hand-built result lines."""

from regflow import schemas
from regflow.operators import network as q
from regflow.operators import network_build as nb
from regflow.plans.model import NetworkModel
from tests.conftest import frame

NAN = float("nan")


def _line(row_ord, mutation, regulator, regulon, edge=1.0, corr=1.0, program="1", hazard=1.0, genes="G1",
          drugs=None, target=None, target_pval=None):
    return (row_ord, mutation, regulator, regulon, edge, corr, program, hazard, genes, drugs, None, None,
            target, target_pval, None, None)


def _raw(spark, lines):
    return frame(spark, lines, schemas.CAUSAL_RESULTS)


def _ids(spark, lines):
    return frame(spark, lines, schemas.GENE_IDS)


def test_id_map_keeps_last_symbol_and_last_integer_entrez(spark):
    ids = _ids(spark, [
        (1, "E1", " 0042 ", "A"), (2, "E1", "NA", None),
        (3, "E2", "123.0", "B"), (4, "E2", "x", "B2"),
        (5, "E3", "-7", "C"), (6, "E3", "", "c"),
        (7, "E4", "+5", "D"), (8, "E4", "00", "D"),
    ])
    got = {r["ensembl_id"]: (r["entrez_id"], r["preferred"]) for r in nb.read_id_map(ids).collect()}
    assert got == {"E1": ("42", None), "E2": (None, "B2"), "E3": ("-7", "c"), "E4": ("0", "D")}


def test_regulons_take_first_hazard_and_last_program(spark):
    raw = _raw(spark, [
        _line(3, "m", "T1", "R1", program="7.0", hazard=3.0),
        _line(1, "m", "T1", "R1", program="2", hazard=1.0),
        _line(5, "m", "T2", "R2", program="x", hazard=2.0),
        _line(6, "m", "T2", "R3", program="4.9", hazard=2.0),
    ])
    got = {r["regulon"]: (r["hazard_ratio"], r["trans_program"]) for r in nb.build_regulons(raw).collect()}
    assert got == {"R1": (1.0, 7), "R2": (2.0, None), "R3": (2.0, 4)}
    regs = {r["regulator"]: r["hazard_ratio"] for r in nb.build_regulators(raw).collect()}
    assert regs == {"T1": 3.0, "T2": 2.0}


def test_roles_treat_zero_null_and_nan_alike(spark):
    raw = _raw(spark, [
        _line(0, "m", "T1", "R1", edge=-0.5, corr=0.5),
        _line(1, "m", "T2", "R1", edge=0.0, corr=0.0),
        _line(2, "m", "T3", "R1", edge=None, corr=None),
        _line(3, "m", "T4", "R1", edge=NAN, corr=NAN),
        _line(4, "m", "T4", "R1", edge=1.0, corr=1.0),
    ])
    muts = {r["row_ord"]: r["mutation_role"] for r in nb.build_mutation_edges(raw).collect()}
    assert muts == {0: "down-regulates", 1: "up-regulates", 2: "up-regulates", 3: "up-regulates", 4: "up-regulates"}
    regs = {r["regulator"]: r["regulator_role"] for r in nb.build_regulator_edges(raw).collect()}
    assert regs == {"T1": "activates", "T2": "represses", "T3": "represses", "T4": "represses"}


def test_membership_is_the_union_of_trimmed_gene_lists(spark):
    raw = _raw(spark, [
        _line(0, "m", "T1", "R1", genes="G1, G2"),
        _line(1, "m", "T1", "R1", genes="G1,G2, G3 ,,"),
        _line(2, "m", "T1", "R2", genes=" "),
    ])
    got = sorted((r["regulon"], r["ensembl_id"]) for r in nb.build_regulon_genes(raw).collect())
    assert got == [("R1", "G1"), ("R1", "G2"), ("R1", "G3")]


def test_annotations_keep_tokens_as_written_and_target_class_whole(spark):
    raw = _raw(spark, [
        _line(0, "m", "T1", "R1", drugs="d1, d2,,d1", target="kinase, other", target_pval=0.1),
        _line(1, "m", "T1", "R1", drugs="d1", target="kinase, other", target_pval=NAN),
    ])
    got = sorted(((r["kind"], r["name"], r["pval"]) for r in nb.build_regulon_annotations(raw).collect()), key=repr)
    assert got == sorted([("drug", " d2", None), ("drug", "d1", None), ("target_class", "kinase, other", 0.1),
                          ("target_class", "kinase, other", None)], key=repr)


def _model(spark):
    raw = _raw(spark, [
        _line(0, "t(4;14)", "E10", "R1", genes="E10,E11"),
        _line(1, "t(4;14)", "E10", "R1", genes="E10,E11"),
        _line(2, "KRAS", "E12", "R1", genes="E10,E11"),
        _line(3, "KRAS", "E13", "R2", genes="E11", program="2"),
        _line(4, "TP53", "E99", "R3", genes=""),
    ])
    # The last line of E13 names only R2; a mutation edge with no regulator edge needs another regulon.
    raw = raw.unionByName(_raw(spark, [_line(5, "NRAS", "E12", "R2", genes="E11", program="2")]))
    ids = _ids(spark, [(1, "E10", "1", "NSD2"), (2, "E11", "2", "MYC"), (3, "E13", "3", None)])
    return NetworkModel(raw=raw, gene_ids=ids)


def test_flows_need_both_edges_and_a_gene_and_keep_repeats(spark):
    flows = {r["row_ord"]: r for r in q.causal_flows(_model(spark)).collect()}
    assert sorted(flows) == [0, 1, 2, 3, 5]
    assert flows[0]["regulator_preferred"] == "NSD2" and flows[0]["num_genes"] == 2
    assert flows[2]["regulator_preferred"] == "E12"


def test_regulator_targets_keep_a_null_symbol_of_a_gene_row(spark):
    # E13 is a gene only if named in a gene list; add it to R2's list to get a gene row with a NULL symbol.
    m = _model(spark)
    m.raw = m.raw.unionByName(_raw(spark, [_line(6, "KRAS", "E13", "R2", genes="E11,E13", program="2")]))
    rows = {r["row_ord"]: r["preferred"] for r in q.regulator_targets(m).collect()}
    assert rows[3] is None and rows[2] == "E12"
    flows = {r["row_ord"]: r["regulator_preferred"] for r in q.causal_flows(m).collect()}
    assert flows[3] == "E13"


def test_search_expands_aliases_exactly(spark):
    got = sorted((r["term"], r["matched_by"], r["row_ord"]) for r in q.search_flows(_model(spark), ["WHSC1", "kras"]).collect())
    assert got == [("WHSC1", "by_mutation", 0), ("WHSC1", "by_mutation", 1),
                   ("WHSC1", "by_regulator", 0), ("WHSC1", "by_regulator", 1)]
    by_gene = sorted((r["term"], r["row_ord"]) for r in q.search_flows_by_gene(_model(spark), ["t(8;14)"]).collect())
    assert by_gene == [("t(8;14)", 0), ("t(8;14)", 1), ("t(8;14)", 2), ("t(8;14)", 3), ("t(8;14)", 5)]


def test_classify_terms_order_and_programs(spark):
    got = {r["term"]: (r["found"], r["type"]) for r in q.classify_terms(
        _model(spark), ["Pr-2", "Pr-3", "pr-2", "e10", "kras", "r1", "myc", "2", "zzz"]).collect()}
    assert got == {"Pr-2": ("yes", "program"), "Pr-3": ("no", "NA"), "pr-2": ("no", "NA"),
                   "e10": ("yes", "regulator"), "kras": ("yes", "mutation"), "r1": ("yes", "bicluster"),
                   "myc": ("yes", "gene"), "2": ("no", "NA"), "zzz": ("no", "NA")}


def test_resolve_genes_takes_the_smallest_ensembl_id(spark):
    got = {r["term"]: (r["ensembl_id"], r["entrez_id"], r["preferred"]) for r in q.resolve_genes(
        _model(spark), ["myc", "1", "nope"]).collect()}
    assert got == {"myc": ("E11", "2", "MYC"), "1": ("E10", "1", "NSD2"), "nope": ("NA", "NA", "NA")}


def test_program_views_go_through_membership(spark):
    m = _model(spark)
    regs = {r["regulon"]: (r["num_genes"], r["num_mutation_edges"], r["num_regulons"]) for r in q.program_regulons(m).collect()}
    assert regs == {"R1": (2, 3, 1), "R2": (1, 2, 1)}
    genes = sorted((r["trans_program"], r["ensembl_id"], r["num_genes"]) for r in q.program_genes(m).collect())
    assert genes == [(1, "E10", 2), (1, "E11", 2), (2, "E11", 1)]
    (summary,) = q.model_summary(
        NetworkModel(raw=m.raw, gene_ids=m.gene_ids, patients_df=frame(spark, [("P",)], "patient string"))
    ).collect()
    assert summary.asDict() == {"num_regulons": 3, "num_regulators": 4, "num_mutations": 4, "num_patients": 1,
                                "num_flows": 6, "num_programs": 2}


def test_graph_edges_number_regulator_edges_first(spark):
    edges = sorted((r["regulon"], r["edge_id"], r["source"], r["target"], r["edge_class"])
                   for r in q.regulon_graph_edges(_model(spark)).collect())
    assert [e for e in edges if e[0] == "R1"] == [
        ("R1", 0, "E12", "R1", "activates"), ("R1", 1, "NSD2", "R1", "activates"),
        ("R1", 2, "KRAS", "E12", "up_regulates"), ("R1", 3, "t(4;14)", "NSD2", "up_regulates"),
        ("R1", 4, "t(4;14)", "NSD2", "up_regulates")]
    nodes = sorted((r["node_class"], r["name"]) for r in q.regulon_graph_nodes(_model(spark), "R1").collect())
    assert nodes == [("bicluster", "R1"), ("mutation", "KRAS"), ("mutation", "t(4;14)"), ("tf", "E12"), ("tf", "NSD2")]


def test_profiles_list_every_item_of_a_regulon(spark):
    rows = q.regulon_profiles(_model(spark), "R1").collect()
    assert {(r["num_flows"], r["num_genes"], r["trans_program"]) for r in rows} == {(3, 2, 1)}
    flows = sorted((r["row_ord"], r["name"], r["regulator"], r["symbol"]) for r in rows if r["section"] == "flow")
    assert flows == [(0, "t(4;14)", "E10", "NSD2"), (1, "t(4;14)", "E10", "NSD2"), (2, "KRAS", "E12", "E12")]
    assert sorted((r["name"], r["symbol"]) for r in rows if r["section"] == "gene") == [("E10", "NSD2"), ("E11", "MYC")]
    regs = sorted((r["regulator"], r["symbol"], r["regulator_role"]) for r in rows if r["section"] == "regulator")
    assert regs == [("E10", "NSD2", "activates"), ("E12", None, "activates")]


def test_profiles_keep_a_regulon_with_nothing_listed(spark):
    m = _model(spark)
    m.raw = m.raw.unionByName(_raw(spark, [_line(7, "KRAS", "E13", "R9", genes="")]))
    m.stored["regulator_edges"] = nb.build_regulator_edges(m.raw).where("regulon != 'R9'")
    m.stored["mutation_edges"] = nb.build_mutation_edges(m.raw).where("regulon != 'R9'")
    (row,) = q.regulon_profiles(m, "R9").collect()
    assert row["section"] is None and row["num_flows"] == 0 and row["num_genes"] == 0


def _four_row_network(spark):
    raw = _raw(spark, [
        _line(1, "t(4;14)", "g1", "R-1", edge=-1.0, corr=0.5, program="1", hazard=1.5, genes="g1,g2", drugs="a,b"),
        _line(2, "KRAS", "g1", "R-1", edge=0.0, corr=-0.5, program="2", hazard=2.5, genes="g2,g3", drugs="b"),
        _line(3, "KRAS", "g9", "R-2", edge=1.0, corr=0.0, program="10", hazard=0.5, genes="g3"),
        _line(4, "KRAS", "g9", "R-2", edge=1.0, corr=0.0, program="10", hazard=0.5, genes="g3"),
    ])
    return NetworkModel(raw=raw, gene_ids=_ids(spark, [(1, "g1", "11", "NSD2"), (2, "g2", "x", "MYC")]))


def test_four_row_network_model(spark):
    m = _four_row_network(spark)
    assert sorted(tuple(r) for r in m.regulons.collect()) == [("R-1", 1.5, 2), ("R-2", 0.5, 10)]
    assert sorted(tuple(r) for r in m.regulators.collect()) == [("g1", 2.5), ("g9", 0.5)]
    assert sorted(tuple(r) for r in m.genes.collect()) == [("g1", "11", "NSD2"), ("g2", None, "MYC"), ("g3", None, None)]
    assert sorted(r["name"] for r in m.regulon_annotations.where("regulon = 'R-1' AND kind = 'drug'").collect()) == ["a", "b"]
    assert sorted((r["row_ord"], r["mutation_role"]) for r in m.mutation_edges.collect()) == [
        (1, "down-regulates"), (2, "up-regulates"), (3, "up-regulates"), (4, "up-regulates")]
    assert sorted(tuple(r) for r in m.regulator_edges.collect()) == [("R-1", "g1", "activates"), ("R-2", "g9", "represses")]


def test_four_row_network_queries(spark):
    m = _four_row_network(spark)
    flows = sorted((r["regulon"], r["regulator_preferred"], r["num_genes"]) for r in q.causal_flows(m).collect())
    assert flows == [("R-1", "NSD2", 3), ("R-1", "NSD2", 3), ("R-2", "g9", 1), ("R-2", "g9", 1)]
    found = [(r["matched_by"]) for r in q.search_flows(m, ["WHSC1"]).collect()]
    assert sorted(found) == ["by_mutation", "by_regulator", "by_regulator"]
    assert q.search_flows_by_gene(m, ["WHSC1"]).count() == 2
    assert q.search_flows(m, ["g9"]).count() == 0 and q.search_flows_by_gene(m, ["g9"]).count() == 0
    assert [r["name"] for r in q.complete_terms(m, "Pr-").orderBy("position").collect()] == ["Pr-2", "Pr-10"]
    kinds = {r["term"]: r["type"] for r in q.classify_terms(m, ["g1", "NSD2", "11"]).collect()}
    assert kinds == {"g1": "regulator", "NSD2": "gene", "11": "NA"}
