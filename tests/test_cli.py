"""The command-line entry point runs a named query and the ETL job."""

import os

from adyield.__main__ import main


def test_query_and_etl_commands(spark, sf001, tmp_path, capsys):
    assert main(["query", "channel_profitability", "--input", sf001]) == 0
    assert "margin_roas" in capsys.readouterr().out
    out = str(tmp_path / "facts")
    assert main(["etl", "--input", sf001, "--output", out]) == 0
    assert sorted(os.listdir(out)) == ["fact_campaign_daily", "fact_channel_daily", "fact_sessions"]
