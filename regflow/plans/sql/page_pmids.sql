-- needs: evidence_facts
-- Page 2 of size 5 of the tier 2 articles for any myeloma and t(4;14); 'All myelomas' opens only the
-- disease branch, so the cancer branch looks for a cancer of that name.
, ids AS (
    SELECT DISTINCT 1 AS branch, pmid FROM ev_tier
    WHERE relation = 'disease_mutation' AND lower(right_name) = lower('t(4;14)')
    UNION ALL
    SELECT DISTINCT 2, pmid FROM ev_tier
    WHERE relation = 'cancer_mutation' AND lower(left_name) = lower('All myelomas') AND lower(right_name) = lower('t(4;14)')
), numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY branch, TRY_CAST(pmid AS DECIMAL(38, 0)) NULLS FIRST, pmid) AS INTEGER) AS position,
           branch, pmid, count(*) OVER () AS total
    FROM ids
)
SELECT position, branch, pmid, total FROM numbered WHERE total <= 5 OR position BETWEEN 6 AND 10
