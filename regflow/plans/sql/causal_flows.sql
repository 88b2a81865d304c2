-- needs: network_model
-- Causal flows: paths with both edges and at least one regulon gene.
SELECT row_ord, regulon, mutation, regulator, regulator_preferred, mutation_role, regulator_role,
       hazard_ratio, num_genes, trans_program
FROM flows
