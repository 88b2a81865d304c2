-- needs: evidence_facts
-- The five article counts of tier 2 for the term t(4;14).
, hits AS (
    SELECT DISTINCT relation, pmid FROM ev_tier
    WHERE lower(left_name) = lower('t(4;14)') OR lower(right_name) = lower('t(4;14)')
)
SELECT count(*) FILTER (WHERE relation IN ('disease_mutation', 'cancer_mutation')) AS num_disease_mutation_pmids,
       count(*) FILTER (WHERE relation = 'disease_regulator') AS num_disease_regulator_pmids,
       count(*) FILTER (WHERE relation = 'disease_regulon') AS num_disease_regulon_pmids,
       count(*) FILTER (WHERE relation = 'mutation_regulator') AS num_mutation_regulator_pmids,
       count(*) FILTER (WHERE relation = 'mutation_drug') AS num_mutation_drug_pmids
FROM hits
