-- The network model tables derived from causal_results and gene_ids, as CTEs.
WITH raw AS (
    SELECT row_ord, mutation, regulator, regulon,
           CASE WHEN isnan(mutation_regulator_edge) THEN NULL ELSE mutation_regulator_edge END AS edge,
           CASE WHEN isnan(spearman_r) THEN NULL ELSE spearman_r END AS corr,
           trans_program, hazard_ratio, regulon_genes, drug_enrichment, hallmarks_enrichment,
           lin_hallmarks, target_class,
           CASE WHEN isnan(target_class_pval) THEN NULL ELSE target_class_pval END AS target_class_pval,
           mechanism_enrichment
    FROM causal_results
),
id_lines AS (
    SELECT ensembl, line_no, preferred,
           regexp_replace(entrez, '^\s+|\s+$', '', 'g') AS e
    FROM gene_ids
),
id_map AS (
    SELECT ensembl AS ensembl_id,
           first(CASE WHEN regexp_full_match(e, '[+-]?[0-9]+')
                      THEN CAST(CAST(e AS HUGEINT) AS VARCHAR) END
                 ORDER BY CASE WHEN regexp_full_match(e, '[+-]?[0-9]+') THEN 0 ELSE 1 END, line_no DESC) AS entrez_id,
           first(preferred ORDER BY line_no DESC) AS preferred
    FROM id_lines GROUP BY ensembl
),
gene_tokens AS (
    SELECT DISTINCT regulon, regexp_replace(tok, '^\s+|\s+$', '', 'g') AS ensembl_id
    FROM (SELECT regulon, unnest(string_split(regulon_genes, ',')) AS tok FROM raw)
),
regulon_genes AS (
    SELECT regulon, ensembl_id FROM gene_tokens WHERE length(ensembl_id) > 0
),
genes AS (
    SELECT g.ensembl_id, m.entrez_id, m.preferred
    FROM (SELECT DISTINCT ensembl_id FROM regulon_genes) g LEFT JOIN id_map m USING (ensembl_id)
),
regulators AS (
    SELECT regulator, first(hazard_ratio ORDER BY row_ord DESC) AS hazard_ratio FROM raw GROUP BY regulator
),
regulons AS (
    SELECT regulon,
           first(hazard_ratio ORDER BY row_ord) AS hazard_ratio,
           first(CASE WHEN isfinite(TRY_CAST(trans_program AS DOUBLE))
                      THEN CAST(trunc(TRY_CAST(trans_program AS DOUBLE)) AS INTEGER) END
                 ORDER BY row_ord DESC) AS trans_program
    FROM raw GROUP BY regulon
),
mutations AS (SELECT DISTINCT mutation FROM raw),
mutation_edges AS (
    SELECT row_ord, regulon, mutation, regulator,
           CASE WHEN edge < 0 THEN 'down-regulates' ELSE 'up-regulates' END AS mutation_role
    FROM raw
),
regulator_edges AS (
    SELECT regulon, regulator,
           first(CASE WHEN corr > 0 THEN 'activates' ELSE 'represses' END ORDER BY row_ord) AS regulator_role
    FROM raw GROUP BY regulon, regulator
),
gene_counts AS (SELECT regulon, count(*) AS num_genes FROM regulon_genes GROUP BY regulon),
names AS (SELECT ensembl_id AS regulator, preferred AS regulator_symbol, true AS has_gene_row FROM genes),
flows AS (
    SELECT me.row_ord, me.regulon, me.mutation, me.regulator,
           coalesce(n.regulator_symbol, me.regulator) AS regulator_preferred,
           n.regulator_symbol,
           me.mutation_role, re.regulator_role, r.hazard_ratio, gc.num_genes, r.trans_program
    FROM mutation_edges me
    JOIN regulator_edges re USING (regulon, regulator)
    JOIN regulons r USING (regulon)
    JOIN gene_counts gc USING (regulon)
    LEFT JOIN names n USING (regulator)
)
