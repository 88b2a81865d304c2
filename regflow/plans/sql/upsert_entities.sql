-- needs: evidence_facts
-- With nothing stored, ids run 1..n per kind in binary name order.
SELECT kind, name, row_number() OVER (PARTITION BY kind ORDER BY name) AS id
FROM (SELECT DISTINCT kind, name FROM ev_sides)
