-- needs: network_model
-- Union of gene lists over all lines of a regulon.
SELECT regulon, ensembl_id FROM regulon_genes
