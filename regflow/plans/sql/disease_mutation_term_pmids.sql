-- needs: evidence_facts
-- Articles of tier 2 with t(4;14) on either side: disease-mutation branch, then cancer-mutation branch.
SELECT DISTINCT 1 AS branch, pmid FROM ev_tier
WHERE relation = 'disease_mutation' AND (lower(left_name) = lower('t(4;14)') OR lower(right_name) = lower('t(4;14)'))
UNION ALL
SELECT DISTINCT 2, pmid FROM ev_tier
WHERE relation = 'cancer_mutation' AND (lower(left_name) = lower('t(4;14)') OR lower(right_name) = lower('t(4;14)'))
