-- needs: expression
-- One value per (gene, patient) from the expression matrix lines.
SELECT ensembl_id, patient, value FROM expression
