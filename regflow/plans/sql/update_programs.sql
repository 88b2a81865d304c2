-- needs: network_model
-- Reloading programs from the same results leaves the stored regulons as they are.
SELECT regulon, hazard_ratio, trans_program FROM regulons
