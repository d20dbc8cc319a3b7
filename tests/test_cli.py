from roadlens import cli
from roadlens.plans import monitors
from tests.oracle import rows_of


def test_report_command_writes_the_report(spark, folder, tmp_path):
    out = str(tmp_path / "top")
    assert cli.main(["report", "top_monitors", "--tables", folder, "--out", out]) == 0
    assert sorted(rows_of(spark.read.parquet(out))) == sorted(rows_of(monitors.top_monitors(spark, folder)))
