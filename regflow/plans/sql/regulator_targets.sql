-- needs: network_model
-- Every path with both edges: regulator hazard and symbol, regulon, role, regulon hazard, mutation, program.
SELECT me.row_ord, me.regulator, rg.hazard_ratio AS regulator_hazard,
       CASE WHEN n.has_gene_row THEN n.regulator_symbol ELSE me.regulator END AS preferred,
       me.regulon, re.regulator_role, r.hazard_ratio, me.mutation, r.trans_program
FROM mutation_edges me
JOIN regulator_edges re USING (regulon, regulator)
JOIN regulons r USING (regulon)
JOIN regulators rg USING (regulator)
LEFT JOIN names n USING (regulator)
