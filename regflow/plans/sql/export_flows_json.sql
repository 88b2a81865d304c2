-- needs: network_model
-- The causal flows, as the JSON export reads back.
SELECT row_ord, regulon, mutation, regulator, regulator_preferred, mutation_role, regulator_role,
       hazard_ratio, num_genes, trans_program
FROM flows
