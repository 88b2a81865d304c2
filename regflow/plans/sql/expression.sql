-- The long expression table parsed from matrix lines; the greatest (file_name, line_no) wins.
WITH expr_header AS (
    SELECT DISTINCT file_name, string_split(line, chr(9)) AS cells FROM expression_lines WHERE line_no = 0
),
expr_patients AS (
    SELECT file_name, unnest(cells) AS patient, unnest(range(1, len(cells) + 1)) AS pos FROM expr_header
),
expr_body AS (
    SELECT DISTINCT file_name, line_no, string_split(line, chr(9)) AS cells
    FROM expression_lines WHERE line_no > 0 AND contains(line, chr(9))
),
expr_cells AS (
    SELECT file_name, line_no, cells[1] AS ensembl_id, unnest(cells) AS cell, unnest(range(1, len(cells) + 1)) AS pos
    FROM expr_body
),
expr_values AS (
    SELECT file_name, line_no, ensembl_id, pos, TRY_CAST(trim(cell) AS DOUBLE) AS value
    FROM expr_cells
    WHERE pos > 1 AND regexp_full_match(trim(cell), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
expression AS (
    SELECT v.ensembl_id, p.patient, first(v.value ORDER BY v.file_name DESC, v.line_no DESC) AS value
    FROM expr_values v JOIN expr_patients p USING (file_name, pos)
    WHERE p.pos > 1 AND isfinite(v.value)
    GROUP BY v.ensembl_id, p.patient
)
