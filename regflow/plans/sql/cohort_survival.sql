-- needs: cohort
-- Non-missing survival times of members.
SELECT regulon, patient, pfs_survival FROM cohort WHERE pfs_survival IS NOT NULL
