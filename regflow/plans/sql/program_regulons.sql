-- needs: network_model
-- Regulons of each program with gene and mutation-edge counts and the program's regulon count.
, edge_counts AS (SELECT regulon, count(*) AS num_mutation_edges FROM mutation_edges GROUP BY regulon),
kept AS (
    SELECT r.trans_program, r.regulon, r.hazard_ratio, gc.num_genes, ec.num_mutation_edges
    FROM regulons r JOIN gene_counts gc USING (regulon) JOIN edge_counts ec USING (regulon)
    WHERE r.trans_program IS NOT NULL
)
SELECT trans_program, regulon, hazard_ratio, num_genes, num_mutation_edges,
       count(*) OVER (PARTITION BY trans_program) AS num_regulons
FROM kept
