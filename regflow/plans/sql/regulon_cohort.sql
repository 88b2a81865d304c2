-- needs: cohort
-- Member patients of each regulon with their attributes.
SELECT regulon, patient, pfs_survival, pfs_status, age, sex FROM cohort
