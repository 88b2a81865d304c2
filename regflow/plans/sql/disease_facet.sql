-- needs: evidence_facts
-- Diseases of tier 2, the mutation relations narrowed to t(4;14).
SELECT name, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position FROM (
    SELECT DISTINCT left_name AS name FROM ev_tier
    WHERE (relation IN ('cancer_mutation', 'disease_mutation') AND lower(right_name) = lower('t(4;14)'))
       OR relation IN ('disease_regulator', 'disease_regulon'))
