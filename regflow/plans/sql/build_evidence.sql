-- needs: evidence_facts
-- Distinct literature facts.
SELECT relation, hr, left_name, right_name, pmid FROM evidence_facts
