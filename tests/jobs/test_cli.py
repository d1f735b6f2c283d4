import pytest

from offspan import load_model
from offspan.plans import cli


def test_runs_job_by_name_with_setting_overrides(spark, awkward, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    assert (
        cli.main(["detect_batch", awkward.path, "--set", "threshold=0.5", "--out", out])
        == 0
    )
    n_outliers = spark.read.parquet(f"{out}/result").filter("is_outlier").count()
    assert n_outliers == sum(row.score >= 0.5 for row in awkward.detected())
    assert load_model(spark, f"{out}/output/model").notes == {"threshold": 0.5}


@pytest.mark.parametrize("setting", ["treshold=0.5", "threshold=half"])
def test_rejects_invalid_setting(setting):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["detect_batch", "/data", "--set", setting])
