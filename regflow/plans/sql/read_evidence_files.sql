-- needs: evidence_facts
-- Cells of every evidence data line under its own file's header.
SELECT file_name, line_no, relation, hr, left_cell, right_cell, pmids_cell FROM ev_cells
