-- needs: network_model
-- Gene id map resolved to one Entrez id and one symbol per Ensembl id, last line wins.
SELECT ensembl_id, entrez_id, preferred FROM id_map
