-- needs: network_model
-- One mutation edge per results line.
SELECT row_ord, regulon, mutation, regulator, mutation_role FROM mutation_edges
