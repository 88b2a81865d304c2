-- needs: cohort
-- Shares of male and female members among those with a sex code.
SELECT regulon, bucket, share FROM sex_bands
