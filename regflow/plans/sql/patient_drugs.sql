-- needs: network_model
-- Drugs of each patient's regulons, with the hypergeometric chance of so many.
, members AS (SELECT DISTINCT patient, regulon, hazard_ratio FROM regulon_patients JOIN regulons USING (regulon)),
drugs AS (
    SELECT DISTINCT regulon, drug FROM (
        SELECT regulon, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS drug FROM (SELECT regulon, unnest(string_split(drug_enrichment, ',')) AS name FROM raw)
    ) WHERE drug <> ''
),
counts AS (
    SELECT patient, drug, count(*) AS k, count(*) FILTER (hazard_ratio > 1 AND NOT isnan(hazard_ratio)) AS risk,
           any_value(n) AS n, any_value(m) AS m, (SELECT count(*) FROM regulons) AS total
    FROM members JOIN drugs USING (regulon)
    JOIN (SELECT patient, count(*) AS n FROM members GROUP BY 1) USING (patient)
    JOIN (SELECT drug, count(*) AS m FROM drugs GROUP BY 1) USING (drug)
    GROUP BY 1, 2
),
terms AS (SELECT *, unnest(range(greatest(k, m + n - total), least(m, n) + 1)) AS i FROM counts)
SELECT patient, drug, k AS num_regulons, risk AS num_risk_regulons,
       sum(exp(lgamma(m + 1) - lgamma(i + 1) - lgamma(m - i + 1)
               + lgamma(total - m + 1) - lgamma(n - i + 1) - lgamma(total - m - n + i + 1)
               - lgamma(total + 1) + lgamma(n + 1) + lgamma(total - n + 1))) AS p_value
FROM terms GROUP BY 1, 2, 3, 4
