"""The command line lists reports and writes one without touching existing paths."""

import os

import pytest

from logpulse.__main__ import main, reports


def test_every_report_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(reports())
    assert {"match_probes", "host_log_volume", "counter_rates", "syslog_to_collection"} <= listed


def test_writes_report_and_refuses_existing_output(spark, data_root, tmp_path):
    out = str(tmp_path / "counts")
    base = os.path.join(data_root, "sf0.001")
    assert main(["delivery_counts", base, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["delivery_counts", base, "--out", out])
