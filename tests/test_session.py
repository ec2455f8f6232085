"""Intermediate tables are removed on request, and nothing else."""

import os

from aula.session import drop_stored, new_run_dir, stored


def test_only_own_intermediate_tables_go(spark):
    drop_stored(spark)
    result = new_run_dir(spark, "result")
    kept = stored(spark.range(5), "numbers")
    kept.write.parquet(result)
    folder = os.path.dirname(kept.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    assert drop_stored(spark) == 1 and drop_stored(spark) == 0
    assert not os.path.exists(folder) and spark.read.parquet(result).count() == 5
