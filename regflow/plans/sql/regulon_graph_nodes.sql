-- needs: network_model
-- Drawing nodes per regulon with a regulator edge: the regulon, its regulators and their mutations.
SELECT DISTINCT regulon, 'bicluster' AS node_class, regulon AS name FROM regulator_edges
UNION
SELECT DISTINCT re.regulon, 'tf', coalesce(n.regulator_symbol, re.regulator)
FROM regulator_edges re LEFT JOIN names n USING (regulator)
UNION
SELECT DISTINCT me.regulon, 'mutation', me.mutation
FROM mutation_edges me JOIN regulator_edges re USING (regulon, regulator)
