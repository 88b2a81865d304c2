-- Member patients of each regulon that exist in patients, memberships counted once,
-- and the share of members in each age, sex and survival band.
WITH cohort AS (
    SELECT m.regulon, m.patient, p.pfs_survival, p.pfs_status, p.age, p.sex
    FROM (SELECT DISTINCT regulon, patient FROM regulon_patients) m JOIN patients p USING (patient)
),
age_counts AS (
    SELECT regulon, CASE WHEN age <= 45 THEN '<= 45' WHEN age <= 65 THEN '46-65' ELSE '> 65' END AS bucket,
           count(*) AS n
    FROM cohort WHERE age IS NOT NULL GROUP BY 1, 2
),
age_bands AS (
    SELECT regulon, bucket, n::DOUBLE / sum(n) OVER (PARTITION BY regulon) AS share FROM age_counts
),
sex_counts AS (
    SELECT regulon, CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS bucket, count(*) AS n
    FROM cohort WHERE sex IS NOT NULL GROUP BY 1, 2
),
sex_bands AS (
    SELECT regulon, bucket, share FROM (
        SELECT regulon, bucket, n::DOUBLE / sum(n) OVER (PARTITION BY regulon) AS share FROM sex_counts
    ) WHERE bucket IS NOT NULL
),
survival_counts AS (
    SELECT regulon,
           CASE WHEN pfs_survival < 500 THEN '< 500' WHEN pfs_survival <= 1000 THEN '500-1000' ELSE '> 1000' END AS bucket,
           count(*) AS n
    FROM cohort WHERE pfs_survival IS NOT NULL GROUP BY 1, 2
),
survival_bands AS (
    SELECT regulon, bucket, n::DOUBLE / sum(n) OVER (PARTITION BY regulon) AS share FROM survival_counts
)
