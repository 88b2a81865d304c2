-- needs: cohort
-- Shares of members in three age bands.
SELECT regulon, bucket, share FROM age_bands
