-- needs: network_model
-- Flows whose mutation or regulator symbol is a default term or one of its aliases.
, aliases(alias_group, name) AS (
    VALUES (0, 't(4;14)'), (0, 'NSD2'), (0, 'WHSC1'), (1, 't(11;14)'), (1, 'CCND1'),
           (2, 't(14;16)'), (2, 'MAF'), (3, 't(8;14)'), (3, 'MYC')
), terms(term) AS (
    VALUES ('t(4;14)'), ('WHSC1'), ('CCND1'), ('t(14;16)'), ('MYC'), ('nsd2'), ('no-such-name')
), expansion AS (
    SELECT DISTINCT t.term, b.name FROM terms t JOIN aliases a ON a.name = t.term JOIN aliases b USING (alias_group)
    UNION
    SELECT term, term FROM terms WHERE term NOT IN (SELECT name FROM aliases)
)
SELECT DISTINCT e.term, 'by_mutation' AS matched_by, f.row_ord, f.regulon, f.mutation, f.regulator, f.regulator_preferred
FROM flows f JOIN expansion e ON f.mutation = e.name
UNION
SELECT DISTINCT e.term, 'by_regulator', f.row_ord, f.regulon, f.mutation, f.regulator, f.regulator_preferred
FROM flows f JOIN expansion e ON f.regulator_symbol = e.name
