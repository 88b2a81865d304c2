-- needs: network_model
-- One row per regulator with the hazard ratio of its last line.
SELECT regulator, hazard_ratio FROM regulators
