-- needs: network_model
-- Row counts of the nine stored model tables.
, annotation_lists AS (
    SELECT regulon, 'drug' AS kind, drug_enrichment AS cell FROM raw
    UNION ALL SELECT regulon, 'mechanism', mechanism_enrichment FROM raw
    UNION ALL SELECT regulon, 'hallmark', hallmarks_enrichment FROM raw
    UNION ALL SELECT regulon, 'lin_hallmark', lin_hallmarks FROM raw
), annotations AS (
    SELECT DISTINCT regulon, kind, name, CAST(NULL AS DOUBLE) AS pval
    FROM (SELECT regulon, kind, unnest(string_split(cell, ',')) AS name FROM annotation_lists WHERE cell IS NOT NULL)
    WHERE name <> ''
    UNION
    SELECT DISTINCT regulon, 'target_class', target_class, target_class_pval FROM raw WHERE target_class IS NOT NULL
)
SELECT 'id_map' AS table_name, count(*) AS rows FROM id_map
UNION ALL SELECT 'mutations', count(*) FROM mutations
UNION ALL SELECT 'genes', count(*) FROM genes
UNION ALL SELECT 'regulators', count(*) FROM regulators
UNION ALL SELECT 'regulons', count(*) FROM regulons
UNION ALL SELECT 'mutation_edges', count(*) FROM mutation_edges
UNION ALL SELECT 'regulator_edges', count(*) FROM regulator_edges
UNION ALL SELECT 'regulon_genes', count(*) FROM regulon_genes
UNION ALL SELECT 'regulon_annotations', count(*) FROM annotations
