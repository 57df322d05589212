"""The command line runs a named query and writes its result as CSV."""

from __future__ import annotations

import os

from shoplens.__main__ import main

from .conftest import data_dir


def test_cli_writes_the_result(spark, work_dir, capsys):
    out = os.path.join(work_dir, "cli-kpis")
    main(["kpis", data_dir("sf0.001"), "--show", "1", "--output", out])
    assert "active_customers" in capsys.readouterr().out
    back = spark.read.option("header", True).csv(out).collect()
    assert len(back) == 1 and int(back[0]["orders"]) > 0
