-- needs: evidence_facts
-- After the stream has consumed every line, the store holds every fact once.
SELECT relation, hr, left_name, right_name, pmid FROM evidence_facts
