-- needs: network_model
-- One row per regulon: hazard of its first line, program of its last line.
SELECT regulon, hazard_ratio, trans_program FROM regulons
