-- needs: network_model
-- Every gene named in a regulon gene list, with its mapped ids.
SELECT ensembl_id, entrez_id, preferred FROM genes
