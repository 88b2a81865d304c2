-- needs: network_model, expression
-- Rows of the five stored cohort tables, and how many of each name a patient missing from patients.
, members AS (SELECT DISTINCT regulon, patient FROM regulon_patients),
stored AS (
    SELECT 'regulon_patients' AS table_name, patient FROM members
    UNION ALL SELECT 'patient_activity', patient FROM patient_activity
    UNION ALL SELECT 'expression', patient FROM expression
    UNION ALL SELECT 'boxplots', patient FROM (
        SELECT DISTINCT m.regulon, m.patient
        FROM members m JOIN regulon_genes g USING (regulon)
        JOIN expression e ON e.ensembl_id = g.ensembl_id AND e.patient = m.patient
    )
)
SELECT 'patients' AS table_name, count(*) AS rows, 0 AS unknown_patients FROM patients
UNION ALL
SELECT table_name, count(*), count(*) FILTER (patient NOT IN (SELECT patient FROM patients WHERE patient IS NOT NULL))
FROM stored GROUP BY table_name
