-- needs: network_model
-- Names starting with the default prefix 't(' (ignoring case; '%' and '_' act as wildcards), numbered by
-- source (regulators, mutations, gene symbols, Ensembl ids) and then name.
, hits AS (
    SELECT 1 AS source_rank, 'regulator' AS source, regulator AS name FROM regulators WHERE regulator ILIKE 't(%'
    UNION ALL SELECT 2, 'mutation', mutation FROM mutations WHERE mutation ILIKE 't(%'
    UNION ALL SELECT 3, 'gene_symbol', preferred FROM genes WHERE preferred ILIKE 't(%'
    UNION ALL SELECT 4, 'ensembl_id', ensembl_id FROM genes WHERE ensembl_id ILIKE 't(%'
)
SELECT CAST(row_number() OVER (ORDER BY source_rank, name) AS INTEGER) AS position, source, name FROM hits
