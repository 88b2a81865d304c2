-- needs: network_model, evidence_facts
-- Articles and tiers behind each mutation -> regulator link of the causal flows.
, links AS (
    SELECT mutation, regulator, regulator_preferred, count(DISTINCT regulon) AS num_regulons
    FROM flows GROUP BY mutation, regulator, regulator_preferred
)
SELECT l.mutation, l.regulator, l.regulator_preferred, l.num_regulons, count(DISTINCT f.pmid) AS num_pmids,
       coalesce(list_sort(list(DISTINCT f.hr) FILTER (f.hr IS NOT NULL)), []) AS tiers
FROM links l LEFT JOIN evidence_facts f
  ON f.relation = 'mutation_regulator' AND lower(f.left_name) = lower(l.mutation)
 AND lower(f.right_name) IN (lower(l.regulator_preferred), lower(l.regulator))
GROUP BY l.mutation, l.regulator, l.regulator_preferred, l.num_regulons
