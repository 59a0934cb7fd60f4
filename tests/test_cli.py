import pytest

from conftest import tables
from dailyseries import __main__ as cli
from dailyseries.plans import cleaning


def test_queries_resolve_by_name():
    assert cli.find_query("stage_counts") is cleaning.stage_counts
    with pytest.raises(SystemExit):
        cli.find_query("no_such_query")


def test_cli_writes_a_report(spark, scratch_dir, capsys):
    cli.main(["station_status", tables("sf0.001"), "--out", scratch_dir + "/status"])
    path = capsys.readouterr().out.strip().splitlines()[-1]
    assert spark.read.parquet(path).count() > 0
