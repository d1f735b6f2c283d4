import re
from pathlib import Path

from offspan.plans.cli import jobs

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_examples_run(spark, awkward, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "first.txt").write_text(" ".join(["1"] * 25))
    namespace = {
        "spark": spark,
        "points": spark.read.parquet(f"{awkward.path}/points.parquet"),
        "folder": str(tmp_path),
    }
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    assert {
        len(namespace[df_name].collect())
        for df_name in ("by_threshold", "by_fraction", "flagged")
    } == {len(awkward.monitored)}
    assert namespace["sets"].read(spark).count() == 1


def test_readme_lists_all_jobs():
    assert [name for name in jobs() if f"`{name}`" not in README] == []
