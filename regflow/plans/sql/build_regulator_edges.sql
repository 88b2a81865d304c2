-- needs: network_model
-- One regulator edge per (regulon, regulator), labelled from its first line.
SELECT regulon, regulator, regulator_role FROM regulator_edges
