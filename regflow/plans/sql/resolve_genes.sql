-- needs: network_model
-- The first gene (smallest Ensembl id) matching each default gene term by any id, ignoring case.
, terms(term) AS (
    VALUES ('NSD2'), ('myc'), ('ENSG00000100003'), ('ensg00000100010'), ('1002'), ('1041'), ('no-such-gene')
), chosen AS (
    SELECT t.term, min(g.ensembl_id) AS ensembl_id
    FROM terms t LEFT JOIN genes g
      ON lower(g.entrez_id) = lower(t.term) OR lower(g.ensembl_id) = lower(t.term) OR lower(g.preferred) = lower(t.term)
    GROUP BY t.term
)
SELECT c.term,
       CASE WHEN c.ensembl_id IS NULL THEN 'NA' ELSE c.ensembl_id END AS ensembl_id,
       CASE WHEN c.ensembl_id IS NULL THEN 'NA' ELSE g.entrez_id END AS entrez_id,
       CASE WHEN c.ensembl_id IS NULL THEN 'NA' ELSE g.preferred END AS preferred
FROM chosen c LEFT JOIN genes g USING (ensembl_id)
