-- needs: network_model
-- Distinct genes of each program through regulon membership, with the program's gene count.
, pg AS (
    SELECT DISTINCT r.trans_program, rg.ensembl_id
    FROM regulons r JOIN regulon_genes rg USING (regulon)
    WHERE r.trans_program IS NOT NULL
)
SELECT pg.trans_program, pg.ensembl_id, g.entrez_id, g.preferred,
       count(*) OVER (PARTITION BY pg.trans_program) AS num_genes
FROM pg JOIN genes g USING (ensembl_id)
