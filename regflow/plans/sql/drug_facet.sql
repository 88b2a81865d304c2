-- needs: evidence_facts
-- Drugs of tier 2 mutation-drug facts of t(4;14), one per fact.
SELECT right_name AS name FROM ev_tier WHERE relation = 'mutation_drug' AND lower(left_name) = lower('t(4;14)')
