"""Readers for the raw inputs and writers for stored tables."""

from regflow.sources.tables import read_input, read_inputs
from regflow.sources.files import (
    read_causal_results_tsv,
    read_documents,
    read_id_map_tsv,
    read_text_lines,
)
from regflow.sources.sinks import export_json, store_if_empty, table_exists_with_rows

__all__ = [
    "export_json",
    "read_causal_results_tsv",
    "read_documents",
    "read_id_map_tsv",
    "read_input",
    "read_inputs",
    "read_text_lines",
    "store_if_empty",
    "table_exists_with_rows",
]
