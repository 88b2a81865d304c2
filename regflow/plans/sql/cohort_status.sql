-- needs: cohort
-- All cohort shares in one table.
SELECT regulon, 'age' AS measure, bucket, share FROM age_bands
UNION ALL SELECT regulon, 'sex', bucket, share FROM sex_bands
UNION ALL SELECT regulon, 'survival', bucket, share FROM survival_bands
