-- needs: cohort
-- Shares of members in three survival bands.
SELECT regulon, bucket, share FROM survival_bands
