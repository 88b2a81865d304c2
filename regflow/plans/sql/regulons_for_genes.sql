-- needs: network_model
-- Regulons and their hazard for every gene matching a default gene term by any id, ignoring case.
, terms(term) AS (
    VALUES ('NSD2'), ('myc'), ('ENSG00000100003'), ('ensg00000100010'), ('1002'), ('1041'), ('no-such-gene')
), hits AS (
    SELECT DISTINCT t.term, g.ensembl_id
    FROM terms t JOIN genes g
      ON lower(g.entrez_id) = lower(t.term) OR lower(g.ensembl_id) = lower(t.term) OR lower(g.preferred) = lower(t.term)
)
SELECT h.term, h.ensembl_id, rg.regulon, r.hazard_ratio
FROM hits h JOIN regulon_genes rg USING (ensembl_id) JOIN regulons r USING (regulon)
