-- needs: evidence_facts
-- Articles of tier 2 mutation-drug facts with t(4;14) on either side.
SELECT DISTINCT pmid FROM ev_tier
WHERE relation = 'mutation_drug' AND (lower(left_name) = lower('t(4;14)') OR lower(right_name) = lower('t(4;14)'))
