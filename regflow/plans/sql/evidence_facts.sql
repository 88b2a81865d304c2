-- Evidence files parsed by each file's own header, and the distinct facts they give, as CTEs.
WITH ev_files AS (
    SELECT file_name,
           list_transform(string_split(line, chr(9)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS hcells,
           CASE regexp_extract(file_name, '([^/]+)_([0-9]+)\.[^./]*$', 1)
               WHEN 'Mut_Cancer_HR' THEN 'cancer_mutation'
               WHEN 'Mut_MM_HR' THEN 'disease_mutation'
               WHEN 'Regulator_MM_HR' THEN 'disease_regulator'
               WHEN 'Regulon_MM_HR' THEN 'disease_regulon'
               WHEN 'Mut_Regulators_Raw_HR' THEN 'mutation_regulator'
               WHEN 'Mut_Drugs_Raw_HR' THEN 'mutation_drug'
           END AS relation,
           TRY_CAST(regexp_extract(file_name, '([^/]+)_([0-9]+)\.[^./]*$', 2) AS INTEGER) AS hr
    FROM (SELECT DISTINCT file_name, line FROM evidence_lines WHERE line_no = 0)
),
ev_positions AS (
    SELECT file_name, relation, hr,
           list_position(hcells, CASE WHEN relation IN ('mutation_regulator', 'mutation_drug') THEN 'Mutation'
                                      ELSE 'Disease' END) AS left_pos,
           coalesce(
               list_position(hcells, CASE relation WHEN 'disease_regulator' THEN 'Regulator'
                                                   WHEN 'mutation_regulator' THEN 'Regulator'
                                                   WHEN 'disease_regulon' THEN 'Regulon'
                                                   WHEN 'mutation_drug' THEN 'Drugs'
                                                   ELSE 'Mutation' END),
               list_position(hcells, CASE relation WHEN 'disease_regulator' THEN 'Regulators'
                                                   WHEN 'mutation_regulator' THEN 'Regulators'
                                                   WHEN 'cancer_mutation' THEN 'Mutations'
                                                   WHEN 'disease_mutation' THEN 'Mutations' END)
           ) AS right_pos,
           list_position(hcells, 'PMIDs') AS pmids_pos
    FROM ev_files WHERE relation IS NOT NULL
),
ev_cells AS (
    SELECT l.file_name, l.line_no, p.relation, p.hr,
           string_split(l.line, chr(9))[p.left_pos] AS left_cell,
           string_split(l.line, chr(9))[p.right_pos] AS right_cell,
           string_split(l.line, chr(9))[p.pmids_pos] AS pmids_cell
    FROM evidence_lines l JOIN ev_positions p USING (file_name)
    WHERE l.line_no > 0 AND contains(l.line, chr(9))
),
ev_split AS (
    SELECT file_name, line_no, relation, hr,
           CASE WHEN relation IN ('mutation_regulator', 'mutation_drug')
                THEN [regexp_replace(left_cell, '^\s+|\s+$', '', 'g')]
                ELSE string_split(regexp_replace(left_cell, '^"+|"+$', '', 'g'), ' or ') END AS lefts,
           CASE WHEN relation IN ('cancer_mutation', 'disease_regulator', 'disease_regulon')
                THEN [regexp_replace(right_cell, '^\s+|\s+$', '', 'g')]
                WHEN relation IN ('disease_mutation', 'mutation_regulator')
                THEN list_transform(string_split(right_cell, ' or '), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g'))
                ELSE string_split(regexp_replace(right_cell, '^"+|"+$', '', 'g'), ' or ') END AS rights,
           list_transform(
               string_split(CASE WHEN relation = 'mutation_drug' THEN replace(pmids_cell, ''']', '') ELSE pmids_cell END, '|'),
               lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')) AS pmids
    FROM ev_cells
),
ev_tokens AS (
    SELECT file_name, line_no, relation, hr,
           coalesce(list_filter(lefts, lambda t: t IS NOT NULL AND length(regexp_replace(t, '\s', '', 'g')) > 0), []) AS lefts,
           coalesce(list_filter(rights, lambda t: t IS NOT NULL AND length(regexp_replace(t, '\s', '', 'g')) > 0), []) AS rights,
           coalesce(list_filter(pmids, lambda t: t IS NOT NULL AND length(t) > 0), []) AS pmids
    FROM ev_split
),
evidence_facts AS (
    SELECT DISTINCT s.relation, s.hr, l.left_name, r.right_name, p.pmid
    FROM ev_tokens s, unnest(s.lefts) AS l(left_name), unnest(s.rights) AS r(right_name), unnest(s.pmids) AS p(pmid)
),
ev_sides AS (
    SELECT hr, relation,
           CASE relation WHEN 'cancer_mutation' THEN 'cancer'
                         WHEN 'mutation_regulator' THEN 'mutation' WHEN 'mutation_drug' THEN 'mutation'
                         ELSE 'disease' END AS kind,
           left_name AS name, pmid
    FROM evidence_facts
    UNION ALL
    SELECT hr, relation,
           CASE relation WHEN 'cancer_mutation' THEN 'mutation' WHEN 'disease_mutation' THEN 'mutation'
                         WHEN 'disease_regulon' THEN 'regulon' WHEN 'mutation_drug' THEN 'drug'
                         ELSE 'regulator' END AS kind,
           right_name AS name, pmid
    FROM evidence_facts
),
ev_tier AS (SELECT * FROM evidence_facts WHERE hr = 2)
