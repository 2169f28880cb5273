"""The command-line runner lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import tallyflow.__main__ as cli
from tallyflow.__main__ import jobs
from tallyflow.plans import inputs


def test_lists_jobs_that_take_a_folder():
    known = jobs()
    assert "transaction_decode" in known and "raw_topic_lines" in known and "fraud_classifier" in known
    assert "train_and_save_fraud_model" not in known


def test_runs_a_job_into_parquet(spark, small, tmp_path):
    import os
    import subprocess
    import sys

    out = str(tmp_path / "catalog")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    cmd = [sys.executable, "-m", "tallyflow", "catalog_current", small, out, "--checkpoint-dir", str(tmp_path / "cp")]
    assert subprocess.run(cmd, env=env, capture_output=True, timeout=600).returncode == 0
    from tallyflow.plans import batch

    assert sorted(spark.read.parquet(out).collect()) == sorted(batch.catalog_current(spark, small).collect())


def test_live_job_starts_from_settings(spark, small, tmp_path, monkeypatch):
    asked = []

    def read(session, settings):
        asked.append((settings.brokers, settings.topic, settings.group))
        return inputs.archive_stream(session, small)

    for name, value in {"BROKERS": "broker:9093", "GROUP": "lines"}.items():
        monkeypatch.setenv("TALLYFLOW_KAFKA_" + name, value)
    monkeypatch.setattr(cli, "read_kafka", read)
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    out = str(tmp_path / "lines")
    assert cli.main(["live", "raw", out, str(tmp_path / "positions"), "--until-caught-up"]) == 0
    assert asked == [("broker:9093", "transaction", "lines")]
    assert spark.read.text(out).count() > 0
