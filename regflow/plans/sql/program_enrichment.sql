-- needs: network_model
-- Hypergeometric test of each annotation within each program, with Benjamini-Hochberg values.
, placed AS (SELECT regulon, trans_program FROM regulons WHERE trans_program IS NOT NULL),
cells AS (
    SELECT regulon, 'drug' AS kind, unnest(string_split(drug_enrichment, ',')) AS name FROM raw
    UNION SELECT regulon, 'mechanism', unnest(string_split(mechanism_enrichment, ',')) FROM raw
    UNION SELECT regulon, 'hallmark', unnest(string_split(hallmarks_enrichment, ',')) FROM raw
    UNION SELECT regulon, 'lin_hallmark', unnest(string_split(lin_hallmarks, ',')) FROM raw
),
annotated AS (
    SELECT regulon, kind, name, trans_program FROM (
        SELECT * FROM cells WHERE name <> ''
        UNION SELECT regulon, 'target_class', target_class FROM raw WHERE target_class IS NOT NULL
    ) JOIN placed USING (regulon)
),
counts AS (
    SELECT a.trans_program, a.kind, a.name, count(*) AS k, any_value(p.n) AS n, any_value(m.m) AS m,
           (SELECT count(*) FROM placed) AS total
    FROM annotated a
    JOIN (SELECT trans_program, count(*) AS n FROM placed GROUP BY 1) p USING (trans_program)
    JOIN (SELECT kind, name, count(*) AS m FROM annotated GROUP BY 1, 2) m USING (kind, name)
    GROUP BY 1, 2, 3
),
terms AS (
    SELECT *, unnest(range(k, least(m, n) + 1)) AS i FROM counts
),
tested AS (
    SELECT trans_program, kind, name, n, m, k,
           sum(exp(lgamma(m + 1) - lgamma(i + 1) - lgamma(m - i + 1)
                   + lgamma(total - m + 1) - lgamma(n - i + 1) - lgamma(total - m - n + i + 1)
                   - lgamma(total + 1) + lgamma(n + 1) + lgamma(total - n + 1))) AS p
    FROM terms GROUP BY 1, 2, 3, 4, 5, 6
),
ranked AS (
    SELECT *, p * count(*) OVER () / count(*) OVER (ORDER BY p) AS adjusted FROM tested
)
SELECT trans_program, kind, name, n AS num_program, m AS num_annotated, k AS num_both, p AS p_value,
       min(adjusted) OVER (ORDER BY p DESC) AS q_value
FROM ranked
