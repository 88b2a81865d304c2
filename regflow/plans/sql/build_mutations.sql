-- needs: network_model
-- Distinct mutation names.
SELECT mutation FROM mutations
