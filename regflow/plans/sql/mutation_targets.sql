-- needs: network_model
-- Every mutation edge with the regulator's display name and the regulon's hazard and program.
SELECT me.row_ord, me.mutation, me.regulator,
       coalesce(n.regulator_symbol, me.regulator) AS regulator_preferred,
       me.regulon, me.mutation_role, r.hazard_ratio, r.trans_program
FROM mutation_edges me
JOIN regulons r USING (regulon)
LEFT JOIN names n USING (regulator)
