-- needs: evidence_facts
-- Drugs of each disease through shared mutations, with the articles behind both links.
, diseases AS (
    SELECT DISTINCT lower(regexp_replace(left_name, '^\s+|\s+$', '', 'g')) AS disease, lower(regexp_replace(right_name, '^\s+|\s+$', '', 'g')) AS mutation, pmid
    FROM evidence_facts WHERE relation IN ('disease_mutation', 'cancer_mutation')
),
drugs AS (
    SELECT DISTINCT lower(regexp_replace(right_name, '^\s+|\s+$', '', 'g')) AS drug, lower(regexp_replace(left_name, '^\s+|\s+$', '', 'g')) AS mutation, pmid
    FROM evidence_facts WHERE relation = 'mutation_drug'
),
joined AS (
    SELECT disease, drug, mutation, list(DISTINCT a.pmid) AS xs, list(DISTINCT b.pmid) AS ys
    FROM diseases a JOIN drugs b USING (mutation)
    WHERE disease <> '' AND drug <> '' AND mutation <> '' GROUP BY ALL
),
merged AS (
    SELECT disease, drug, count(*) AS num_mutations, list_distinct(flatten(list(xs))) AS xs, list_distinct(flatten(list(ys))) AS ys
    FROM joined GROUP BY disease, drug
)
SELECT disease, drug, num_mutations, len(xs) AS num_disease_pmids, len(ys) AS num_drug_pmids, len(list_intersect(xs, ys)) AS num_common_pmids
FROM merged
