-- needs: evidence_facts
-- Per tier, relation, kind and name: the sorted distinct article ids.
SELECT hr, relation, kind, name, list_sort(list(DISTINCT pmid)) AS pmids FROM ev_sides GROUP BY hr, relation, kind, name
