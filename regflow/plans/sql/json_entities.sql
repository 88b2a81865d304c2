-- needs: regulon_json_entries
-- Distinct genes, mutations and regulators named in the documents.
SELECT DISTINCT kind, name FROM (
    SELECT 'gene' AS kind, unnest(genes) AS name FROM json_entries
    UNION ALL SELECT 'mutation', edge_1[1] FROM json_entries
    UNION ALL SELECT 'regulator', edge_1[3] FROM json_entries
    UNION ALL SELECT 'regulator', edge_2[1] FROM json_entries
) WHERE name IS NOT NULL
