-- needs: network_model, expression
-- Box plots ranked within each regulon by median, then patient.
, boxplots AS (
    SELECT m.regulon, m.patient, min(e.value) AS min_value,
           quantile_cont(e.value, 0.25) AS lower_quartile, quantile_cont(e.value, 0.5) AS median,
           quantile_cont(e.value, 0.75) AS upper_quartile, max(e.value) AS max_value
    FROM (SELECT DISTINCT regulon, patient FROM regulon_patients) m
    JOIN regulon_genes rg USING (regulon)
    JOIN expression e ON e.ensembl_id = rg.ensembl_id AND e.patient = m.patient
    GROUP BY m.regulon, m.patient
)
SELECT regulon, CAST(row_number() OVER (PARTITION BY regulon ORDER BY median, patient) AS INTEGER) AS rank,
       patient, min_value, lower_quartile, median, upper_quartile, max_value
FROM boxplots
