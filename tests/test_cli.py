import os

from compare import data_dir

from bizlens import cli


def test_every_registered_domain_job_is_listed():
    names = cli.available_jobs()
    assert "diner_total_spend" in names and "bank_daily_interest_compound" in names
    assert "pizza_orders_stream_ingest" in names and "join_anti" in names
    assert "subs_monthly_metrics" in names and "subs_churn_risk" in names and "bank_node_load" in names
    assert "total_spend" not in names


def test_run_writes_a_new_folder(spark, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "spend")
    assert cli.main(["run", "diner_total_spend", data_dir("odd"), "--out", out,
                     "--show", "3"]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "total_spent" in capsys.readouterr().out
