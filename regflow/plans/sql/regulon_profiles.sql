-- needs: network_model
-- The regulon profile in long form: each regulon's header repeated on one row per listed item.
, paths AS (
    SELECT me.row_ord, me.regulon, me.mutation, me.regulator, me.mutation_role, re.regulator_role
    FROM mutation_edges me JOIN regulator_edges re USING (regulon, regulator)
), header AS (
    SELECT r.regulon, r.hazard_ratio, r.trans_program,
           coalesce(f.n, 0) AS num_flows, coalesce(g.num_genes, 0) AS num_genes
    FROM regulons r
    LEFT JOIN (SELECT regulon, count(*) AS n FROM paths GROUP BY regulon) f USING (regulon)
    LEFT JOIN gene_counts g USING (regulon)
), annotation_lists AS (
    SELECT regulon, 'drug' AS kind, drug_enrichment AS cell FROM raw
    UNION ALL SELECT regulon, 'mechanism', mechanism_enrichment FROM raw
    UNION ALL SELECT regulon, 'enriched_hallmark', hallmarks_enrichment FROM raw
    UNION ALL SELECT regulon, 'hallmark', lin_hallmarks FROM raw
), items AS (
    SELECT p.regulon, 'flow' AS section, p.mutation AS name, p.regulator,
           coalesce(n.regulator_symbol, p.regulator) AS symbol, p.mutation_role AS role, p.regulator_role,
           NULL::DOUBLE AS value, p.row_ord
    FROM paths p LEFT JOIN names n USING (regulator)
    UNION ALL
    SELECT re.regulon, 'regulator', re.regulator, re.regulator, n.regulator_symbol, NULL, re.regulator_role,
           rg.hazard_ratio, NULL
    FROM regulator_edges re LEFT JOIN names n USING (regulator) LEFT JOIN regulators rg USING (regulator)
    UNION ALL
    SELECT rg.regulon, 'gene', rg.ensembl_id, NULL, g.preferred, NULL, NULL, NULL, NULL
    FROM regulon_genes rg LEFT JOIN genes g USING (ensembl_id)
    UNION ALL
    SELECT DISTINCT regulon, kind, name, NULL, NULL, NULL, NULL, NULL, NULL
    FROM (SELECT regulon, kind, unnest(string_split(cell, ',')) AS name FROM annotation_lists WHERE cell IS NOT NULL)
    WHERE name <> ''
    UNION ALL
    SELECT DISTINCT regulon, 'target_class', target_class, NULL, NULL, NULL, NULL, target_class_pval, NULL
    FROM raw WHERE target_class IS NOT NULL
)
SELECT h.regulon, h.hazard_ratio, h.trans_program, h.num_flows, h.num_genes, i.section, i.name, i.regulator,
       i.symbol, i.role, i.regulator_role, i.value, i.row_ord
FROM header h LEFT JOIN items i USING (regulon)
