-- needs: cohort
-- Non-missing ages of members, truncated to whole years.
SELECT regulon, patient, CAST(trunc(age) AS INTEGER) AS age_years FROM cohort WHERE age IS NOT NULL
