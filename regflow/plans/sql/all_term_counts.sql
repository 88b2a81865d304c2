-- needs: evidence_facts
-- The five term counts for every tier and lower-case name.
, hits AS (
    SELECT DISTINCT hr, lower(name) AS term, relation, pmid FROM ev_sides
)
SELECT hr, term,
       count(*) FILTER (WHERE relation IN ('disease_mutation', 'cancer_mutation')) AS num_disease_mutation_pmids,
       count(*) FILTER (WHERE relation = 'disease_regulator') AS num_disease_regulator_pmids,
       count(*) FILTER (WHERE relation = 'disease_regulon') AS num_disease_regulon_pmids,
       count(*) FILTER (WHERE relation = 'mutation_regulator') AS num_mutation_regulator_pmids,
       count(*) FILTER (WHERE relation = 'mutation_drug') AS num_mutation_drug_pmids
FROM hits GROUP BY hr, term
