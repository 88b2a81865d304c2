-- needs: regulon_json_entries
-- One row per regulon id of each document.
SELECT file_name, regulon_id, genes, edge_1, edge_2 FROM json_entries
