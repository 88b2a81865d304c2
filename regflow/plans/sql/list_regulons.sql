-- needs: network_model
-- Every regulon with its hazard ratio.
SELECT regulon, hazard_ratio FROM regulons
