-- needs: evidence_facts
-- The five article counts of tier 2 for disease Multiple myeloma and mutation t(4;14), other sides open.
, hits AS (
    SELECT DISTINCT relation, pmid FROM ev_tier
    WHERE (relation IN ('disease_mutation', 'cancer_mutation')
           AND lower(left_name) = lower('Multiple myeloma') AND lower(right_name) = lower('t(4;14)'))
       OR (relation IN ('disease_regulator', 'disease_regulon') AND lower(left_name) = lower('Multiple myeloma'))
       OR (relation IN ('mutation_regulator', 'mutation_drug') AND lower(left_name) = lower('t(4;14)'))
)
SELECT count(*) FILTER (WHERE relation IN ('disease_mutation', 'cancer_mutation')) AS num_disease_mutation_pmids,
       count(*) FILTER (WHERE relation = 'disease_regulator') AS num_disease_regulator_pmids,
       count(*) FILTER (WHERE relation = 'disease_regulon') AS num_disease_regulon_pmids,
       count(*) FILTER (WHERE relation = 'mutation_regulator') AS num_mutation_regulator_pmids,
       count(*) FILTER (WHERE relation = 'mutation_drug') AS num_mutation_drug_pmids
FROM hits
