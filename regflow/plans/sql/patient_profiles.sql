-- Each patient with attributes and sorted (regulator, activity) list.
WITH acts AS (
    SELECT patient,
           list({'regulator': regulator, 'activity': CASE WHEN isnan(activity) THEN NULL ELSE activity END}
                ORDER BY regulator, CASE WHEN isnan(activity) THEN NULL ELSE activity END NULLS FIRST) AS activities
    FROM patient_activity GROUP BY patient
)
SELECT p.patient, p.pfs_survival, p.pfs_status, p.age, p.sex, coalesce(a.activities, []) AS activities
FROM patients p LEFT JOIN acts a USING (patient)
