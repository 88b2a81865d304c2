-- Regulon JSON documents as one entry per (file, regulon id), as CTEs.
WITH json_entries AS (
    SELECT d.file_name, j.key AS regulon_id,
           CAST(json_extract(j.value, '$.genes') AS VARCHAR[]) AS genes,
           CAST(json_extract(j.value, '$.edge_1') AS VARCHAR[]) AS edge_1,
           CAST(json_extract(j.value, '$.edge_2') AS VARCHAR[]) AS edge_2
    FROM (SELECT file_name, content FROM regulon_json WHERE json_valid(content)) d, json_each(d.content) j
)
