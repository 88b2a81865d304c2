-- needs: network_model
-- One row of model counts.
SELECT (SELECT count(*) FROM regulons) AS num_regulons,
       (SELECT count(*) FROM regulators) AS num_regulators,
       (SELECT count(*) FROM mutations) AS num_mutations,
       (SELECT count(*) FROM patients) AS num_patients,
       (SELECT count(*) FROM mutation_edges JOIN regulator_edges USING (regulon, regulator)) AS num_flows,
       (SELECT count(DISTINCT trans_program) FROM regulons) AS num_programs
