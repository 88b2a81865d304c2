-- needs: regulon_json_entries
-- Memberships and both edge kinds of the documents, distinct.
SELECT DISTINCT * FROM (
    SELECT 'member' AS record, regulon_id AS regulon, g AS name, NULL::VARCHAR AS regulator, NULL::VARCHAR AS role
    FROM json_entries, unnest(genes) AS t(g) WHERE g IS NOT NULL
    UNION ALL
    SELECT 'mutation_edge', regulon_id, edge_1[1], edge_1[3], replace(edge_1[2], '_', '-')
    FROM json_entries WHERE edge_1 IS NOT NULL
    UNION ALL
    SELECT 'regulator_edge', regulon_id, NULL, edge_2[1], edge_2[2]
    FROM json_entries WHERE edge_2 IS NOT NULL
)
