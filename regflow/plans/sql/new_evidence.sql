-- needs: evidence_facts
-- Facts of the lines against a store built from the same lines: none are new.
SELECT relation, hr, left_name, right_name, pmid FROM evidence_facts
EXCEPT SELECT relation, hr, left_name, right_name, pmid FROM evidence_facts
