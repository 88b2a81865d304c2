"""The command line runs any job and writes its result as Parquet."""

from regflow.__main__ import available_jobs, main
from regflow.plans import network_jobs
from tests.conftest import spark_rows


def test_every_job_module_function_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = [line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()]
    assert {"load_causal_network", "causal_flows", "load_evidence", "expression_boxplots"} <= set(listed)
    assert set(listed) == set(available_jobs())


def test_a_job_writes_its_result(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/summary"
    assert main(["model_summary", sf0001, "--out", out]) == 0
    assert spark_rows(spark.read.parquet(out)) == spark_rows(network_jobs.model_summary_job(spark, sf0001))
