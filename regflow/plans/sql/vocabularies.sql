-- needs: evidence_facts
-- Distinct names per kind over all tiers, ranked in binary order.
SELECT kind, name, CAST(row_number() OVER (PARTITION BY kind ORDER BY name) AS INTEGER) AS position
FROM (SELECT DISTINCT kind, name FROM ev_sides)
