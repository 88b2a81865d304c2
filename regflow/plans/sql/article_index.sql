-- needs: evidence_facts
-- Per tier and article: the sorted distinct names of each kind.
SELECT hr, pmid,
       list_sort(coalesce(list(DISTINCT name) FILTER (WHERE kind = 'cancer'), [])) AS cancers,
       list_sort(coalesce(list(DISTINCT name) FILTER (WHERE kind = 'mutation'), [])) AS mutations,
       list_sort(coalesce(list(DISTINCT name) FILTER (WHERE kind = 'disease'), [])) AS diseases,
       list_sort(coalesce(list(DISTINCT name) FILTER (WHERE kind = 'regulator'), [])) AS regulators,
       list_sort(coalesce(list(DISTINCT name) FILTER (WHERE kind = 'regulon'), [])) AS regulons,
       list_sort(coalesce(list(DISTINCT name) FILTER (WHERE kind = 'drug'), [])) AS drugs
FROM ev_sides GROUP BY hr, pmid
