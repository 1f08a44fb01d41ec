"""Results at a named place, and event logs in several formats."""

import pytest
from funnelscope.sources.published import new_run, publish, published_dir


def test_readers_see_only_finished_runs(spark, tmp_path):
    place = str(tmp_path / "report")
    with pytest.raises(FileNotFoundError):
        published_dir(spark, place)
    for i in range(3):
        run = new_run(place)
        spark.range(i + 1).write.parquet(f"{run}/rows")
        publish(spark, place, run)
        spark.range(99).write.parquet(f"{new_run(place)}/rows")  # a later run that stopped before the end
        assert spark.read.parquet(f"{published_dir(spark, place)}/rows").count() == i + 1
