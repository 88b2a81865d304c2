-- needs: network_model
-- The kind each default search term names: program, regulator, mutation, regulon or gene.
, terms(term) AS (
    VALUES ('Pr-1'), ('Pr-2'), ('Pr-999'), ('pr-1'), ('t(4;14)'), ('NSD2'), ('nsd2'), ('R-1'), ('r-1'),
           ('ENSG00000100001'), ('ensg00000100002'), ('1002'), ('MYC'), ('no-such-name')
), kinds AS (
    SELECT lower(regulator) AS k, 1 AS pri, 'regulator' AS type FROM regulators
    UNION ALL SELECT lower(mutation), 2, 'mutation' FROM mutations
    UNION ALL SELECT lower(regulon), 3, 'bicluster' FROM regulons
    UNION ALL SELECT lower(ensembl_id), 4, 'gene' FROM genes
    UNION ALL SELECT lower(preferred), 4, 'gene' FROM genes WHERE preferred IS NOT NULL
), typed AS (
    SELECT t.term,
           CASE WHEN starts_with(t.term, 'Pr-') THEN
                    (SELECT 'program' FROM regulons r
                     WHERE r.trans_program = TRY_CAST(substr(t.term, 4) AS INTEGER) LIMIT 1)
                ELSE (SELECT k.type FROM kinds k WHERE k.k = lower(t.term) ORDER BY k.pri LIMIT 1) END AS type
    FROM terms t
)
SELECT term, CASE WHEN type IS NULL THEN 'no' ELSE 'yes' END AS found, coalesce(type, 'NA') AS type FROM typed
