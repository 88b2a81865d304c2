-- needs: network_model, evidence_facts
-- Drugs of each mutation: regulons enriched for the drug, and articles that link the two.
, driven AS (
    SELECT DISTINCT lower(regexp_replace(mutation, '^\s+|\s+$', '', 'g')) AS mutation, regulon,
           CASE WHEN NOT isnan(hazard_ratio) THEN hazard_ratio END AS hazard_ratio
    FROM flows
),
enriched AS (
    SELECT DISTINCT regulon, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS drug
    FROM (SELECT regulon, unnest(string_split(drug_enrichment, ',')) AS name FROM raw)
),
from_network AS (
    SELECT mutation, drug, count(DISTINCT regulon) AS num_regulons, max(hazard_ratio) AS max_hazard_ratio
    FROM driven JOIN enriched USING (regulon) WHERE mutation <> '' AND drug <> '' GROUP BY mutation, drug
),
linked AS (
    SELECT lower(regexp_replace(left_name, '^\s+|\s+$', '', 'g')) AS mutation,
           lower(regexp_replace(right_name, '^\s+|\s+$', '', 'g')) AS drug, pmid
    FROM evidence_facts WHERE relation = 'mutation_drug'
),
from_articles AS (
    SELECT mutation, drug, count(DISTINCT pmid) AS num_pmids
    FROM linked WHERE mutation <> '' AND drug <> '' GROUP BY mutation, drug
)
SELECT mutation, drug, coalesce(num_regulons, 0) AS num_regulons, max_hazard_ratio, coalesce(num_pmids, 0) AS num_pmids
FROM from_network FULL JOIN from_articles USING (mutation, drug)
