"""Explicit schemas of the raw inputs and the stored model tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, D, I, L = StringType(), DoubleType(), IntegerType(), LongType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CAUSAL_RESULTS = _struct(
    ("row_ord", L),
    ("mutation", S),
    ("regulator", S),
    ("regulon", S),
    ("mutation_regulator_edge", D),
    ("spearman_r", D),
    ("trans_program", S),
    ("hazard_ratio", D),
    ("regulon_genes", S),
    ("drug_enrichment", S),
    ("hallmarks_enrichment", S),
    ("lin_hallmarks", S),
    ("target_class", S),
    ("target_class_pval", D),
    ("mechanism_enrichment", S),
    ("hazard_ratio_pval", D),
)

GENE_IDS = _struct(("line_no", L), ("ensembl", S), ("entrez", S), ("preferred", S))
GENE_XREFS = _struct(("ensembl_id", S), ("description", S), ("uniprot_ids", ArrayType(S)))
PROTEIN_XML = _struct(("uniprot_id", S), ("xml", S))
PATIENTS = _struct(("patient", S), ("pfs_survival", D), ("pfs_status", I), ("age", D), ("sex", I))
REGULON_PATIENTS = _struct(("regulon", S), ("patient", S))
PATIENT_ACTIVITY = _struct(("patient", S), ("regulator", S), ("activity", D))
TEXT_LINES = _struct(("file_name", S), ("line_no", L), ("line", S))
CITATION_XML = _struct(("record_no", L), ("xml", S))
REGULON_JSON = _struct(("file_name", S), ("content", S))

INPUTS = {
    "causal_results": CAUSAL_RESULTS,
    "gene_ids": GENE_IDS,
    "gene_xrefs": GENE_XREFS,
    "protein_xml": PROTEIN_XML,
    "patients": PATIENTS,
    "regulon_patients": REGULON_PATIENTS,
    "patient_activity": PATIENT_ACTIVITY,
    "expression_lines": TEXT_LINES,
    "evidence_lines": TEXT_LINES,
    "citation_xml": CITATION_XML,
    "regulon_json": REGULON_JSON,
}

EVIDENCE = _struct(("relation", S), ("hr", I), ("left_name", S), ("right_name", S), ("pmid", S))
ENTITIES = _struct(("kind", S), ("name", S), ("id", L))
REGULONS = _struct(("regulon", S), ("hazard_ratio", D), ("trans_program", I))

FLOWS = _struct(
    ("row_ord", L),
    ("regulon", S),
    ("mutation", S),
    ("regulator", S),
    ("regulator_preferred", S),
    ("mutation_role", S),
    ("regulator_role", S),
    ("hazard_ratio", D),
    ("num_genes", L),
    ("trans_program", I),
)
