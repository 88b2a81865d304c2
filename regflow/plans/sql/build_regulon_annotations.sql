-- needs: network_model
-- Distinct drug, mechanism, hallmark, lin_hallmark and target-class annotations per regulon.
, lists AS (
    SELECT regulon, 'drug' AS kind, drug_enrichment AS cell FROM raw
    UNION ALL SELECT regulon, 'mechanism', mechanism_enrichment FROM raw
    UNION ALL SELECT regulon, 'hallmark', hallmarks_enrichment FROM raw
    UNION ALL SELECT regulon, 'lin_hallmark', lin_hallmarks FROM raw
),
toks AS (SELECT regulon, kind, unnest(string_split(cell, ',')) AS name FROM lists WHERE cell IS NOT NULL)
SELECT DISTINCT regulon, kind, name, CAST(NULL AS DOUBLE) AS pval FROM toks WHERE name <> ''
UNION
SELECT DISTINCT regulon, 'target_class', target_class, target_class_pval FROM raw WHERE target_class IS NOT NULL
