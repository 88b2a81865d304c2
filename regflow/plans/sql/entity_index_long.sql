-- needs: evidence_facts
-- One row per tier, relation, kind, name and article id.
SELECT DISTINCT hr, relation, kind, name, pmid FROM ev_sides
