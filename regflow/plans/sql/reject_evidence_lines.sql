-- needs: evidence_facts
-- Lines after the header that give no fact, with the first reason that applies; lines of files that
-- are not evidence files, or have no header, have no left cell.
SELECT DISTINCT l.file_name, l.line_no,
       CASE WHEN NOT contains(l.line, chr(9)) THEN 'no_tab'
            WHEN t.lefts IS NULL OR len(t.lefts) = 0 THEN 'no_left'
            WHEN len(t.rights) = 0 THEN 'no_right'
            ELSE 'no_pmid' END AS reason
FROM evidence_lines l LEFT JOIN ev_tokens t USING (file_name, line_no)
WHERE l.line_no > 0
  AND (NOT contains(l.line, chr(9)) OR t.lefts IS NULL OR len(t.lefts) = 0 OR len(t.rights) = 0 OR len(t.pmids) = 0)
