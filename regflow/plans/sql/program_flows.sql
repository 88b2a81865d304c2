-- needs: network_model
-- Causal flows of regulons that have a program.
SELECT row_ord, regulon, mutation, regulator, regulator_preferred, mutation_role, regulator_role, hazard_ratio,
       num_genes, trans_program
FROM flows WHERE trans_program IS NOT NULL
