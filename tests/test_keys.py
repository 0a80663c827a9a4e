"""Ranks within groups, where NULL is a group like any other."""

from pyspark.sql import functions as F

from tablearn.functions.keys import number_rows


def test_null_group_keeps_its_rows(spark):
    rows = [(i, [None, "a", "b"][i % 3]) for i in range(30)]
    table = spark.createDataFrame(rows, "id long, label string")
    got = number_rows(table, [F.col("id")], F.floor(F.col("id") / 10).cast("int"), ["label"]).collect()
    assert sorted((r["id"], r["rank"]) for r in got) == [(i, i // 3 + 1) for i in range(30)]
