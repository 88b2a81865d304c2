"""Gene annotation from cross-references and protein records.

Descriptions, protein ids and protein function texts come from tables
(a cross-reference dump and a protein XML dump) joined by id, instead of a
web call per gene.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.operators.xml_records import local_name, parse_xml, whole_text

MISSING = "-"


def _function_text(root: ET.Element) -> dict[str, str | None]:
    """The text of an entry's last function comment, namespaces ignored."""
    comments = [c for entry in root.iter() if local_name(entry) == "entry"
                for c in entry if local_name(c) == "comment" and c.get("type") == "function"]
    if not comments:
        return {}
    return {"function": "".join(whole_text(text) for text in comments[-1] if local_name(text) == "text")}


def extract_protein_functions(records: DataFrame) -> DataFrame:
    """Per protein record: the joined text of its last function comment, ``-`` if none or malformed."""
    parsed = parse_xml(records.select("uniprot_id", "xml"), _function_text, ("function",))
    return parsed.select("uniprot_id", F.coalesce("function", F.lit(MISSING)).alias("function"))


def annotate_genes(genes: DataFrame, xrefs: DataFrame, functions: DataFrame) -> DataFrame:
    """Add description, first protein id and its function text to every gene; ``-`` when absent."""
    refs = xrefs.select(
        "ensembl_id",
        "description",
        F.get(F.col("uniprot_ids"), 0).alias("uniprot_id"),
    )
    out = genes.join(refs, on="ensembl_id", how="left").join(functions, on="uniprot_id", how="left")
    return out.select(
        "ensembl_id",
        "entrez_id",
        "preferred",
        F.coalesce("description", F.lit(MISSING)).alias("description"),
        F.coalesce("uniprot_id", F.lit(MISSING)).alias("uniprot_id"),
        F.when(F.col("uniprot_id").isNull(), F.lit(MISSING)).otherwise(F.coalesce("function", F.lit(MISSING))).alias("function"),
    )


def annotate_genes_for(ids: DataFrame, genes: DataFrame, xrefs: DataFrame, records: DataFrame) -> DataFrame:
    """``annotate_genes`` for the genes whose ``ensembl_id`` appears in ``ids`` only.

    Genes and cross-references are narrowed to those ids first, and only the
    protein records of their first protein ids are parsed, so a lookup of a
    few genes does not parse the whole protein table.
    """
    wanted = ids.select("ensembl_id").distinct()
    these_genes = genes.join(wanted, on="ensembl_id", how="left_semi")
    these_refs = xrefs.join(wanted, on="ensembl_id", how="left_semi")
    proteins = these_refs.select(F.get(F.col("uniprot_ids"), 0).alias("uniprot_id")).where(
        F.col("uniprot_id").isNotNull()
    ).distinct()
    these_records = records.join(proteins, on="uniprot_id", how="left_semi")
    return annotate_genes(these_genes, these_refs, extract_protein_functions(these_records))


def gene_info(resolved: DataFrame, annotated: DataFrame) -> DataFrame:
    """Resolved terms with their gene's annotations; a term not found gets ``NA`` ids and ``-`` annotations."""
    ann = annotated.select("ensembl_id", "description", "uniprot_id", "function")
    out = resolved.join(ann, on="ensembl_id", how="left")
    return out.select(
        "term",
        "ensembl_id",
        "entrez_id",
        "preferred",
        F.coalesce("description", F.lit(MISSING)).alias("description"),
        F.coalesce("uniprot_id", F.lit(MISSING)).alias("uniprot_id"),
        F.coalesce("function", F.lit(MISSING)).alias("function"),
    )
