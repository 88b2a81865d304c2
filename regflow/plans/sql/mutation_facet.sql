-- needs: evidence_facts
-- Mutations of tier 2, the disease relation narrowed to Multiple myeloma.
SELECT name, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position FROM (
    SELECT right_name AS name FROM ev_tier
    WHERE relation = 'disease_mutation' AND lower(left_name) = lower('Multiple myeloma')
    UNION
    SELECT left_name FROM ev_tier WHERE relation IN ('mutation_drug', 'mutation_regulator'))
