import pytest

from fairlake import cli
from fairlake.plans import layers_sql
from tests.support import TINY, assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())


def test_prints_job_result(capsys):
    cli.main(["positive_rate_by_group", TINY])
    assert "pct_gt50k" in capsys.readouterr().out


def test_job_populates_lake_and_writes_result(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    output_dir = str(tmp_path / "counts")
    cli.main(
        [
            "build_layers",
            TINY,
            "--lake",
            lake_dir,
            "--prefix",
            "cli_",
            "--output",
            output_dir,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_dir), run_sql(TINY, layers_sql.BUILD_LAYERS)
    )
    assert (
        spark.table("cli_gold.census_biased").count()
        < spark.table("cli_gold.census").count()
    )
