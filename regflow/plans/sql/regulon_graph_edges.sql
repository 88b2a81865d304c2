-- needs: network_model
-- Numbered drawing edges per regulon, regulator edges first, then by source, target and class.
, e AS (
    SELECT re.regulon, 0 AS kind, coalesce(n.regulator_symbol, re.regulator) AS source, re.regulon AS target,
           replace(re.regulator_role, '-', '_') AS edge_class
    FROM regulator_edges re LEFT JOIN names n USING (regulator)
    UNION ALL
    SELECT me.regulon, 1, me.mutation, coalesce(n.regulator_symbol, me.regulator),
           replace(me.mutation_role, '-', '_')
    FROM mutation_edges me JOIN regulator_edges re USING (regulon, regulator) LEFT JOIN names n USING (regulator)
)
SELECT regulon,
       CAST(row_number() OVER (PARTITION BY regulon ORDER BY kind, source, target, edge_class) - 1 AS INTEGER) AS edge_id,
       source, target, edge_class
FROM e
