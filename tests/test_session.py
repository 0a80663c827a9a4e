"""Writing of tables between the steps of a job."""

import time

from pyspark.sql import functions as F

from tablearn.session import SHUFFLE_CLEANUP, cut_lineage, shuffles_removed


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    counts = lambda: spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    before = files()
    cut_lineage(counts())
    stop = time.time() + 20
    while files() > before and time.time() < stop:
        time.sleep(0.1)
    left = files()
    assert left <= before
    counts().write.parquet(str(tmp_path / "plain"))
    assert files() > left
    with shuffles_removed(spark), shuffles_removed(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == "false"
