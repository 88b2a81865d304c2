-- needs: evidence_facts
-- Regulons of tier 2 disease-regulon facts of Multiple myeloma, one per fact.
SELECT right_name AS name, CAST(row_number() OVER (ORDER BY right_name) AS INTEGER) AS position
FROM ev_tier WHERE relation = 'disease_regulon' AND lower(left_name) = lower('Multiple myeloma')
