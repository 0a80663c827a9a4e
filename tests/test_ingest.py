"""Steps of the batch ingest."""

from tablearn.sources.ingest import drop_repeats, one_row_each, strip_text


def test_repeats_are_dropped_with_one_sort(spark, capsys):
    rows = spark.createDataFrame([("a", 1, None), ("b", 2, 5), ("a", 1, None), (None, 3, 7), ("b", 2, 5)], "text string, key long, n int")
    once = drop_repeats(rows, "key")
    once.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert once.columns == rows.columns
    assert sorted(once.collect(), key=lambda r: r["key"]) == [("a", 1, None), ("b", 2, 5), (None, 3, 7)]


def test_only_repeated_rows_are_shuffled_whole(spark, capsys):
    rows = spark.createDataFrame([("a", 1, None), ("b", 2, 5), ("a", 1, None), (None, 3, 7), ("c", None, 1), ("c", None, 1)], "text string, key long, n int")
    once = one_row_each(rows, "key")
    once.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in plan and "Sort [" not in plan
    expected = {("a", 1, None), ("b", 2, 5), (None, 3, 7), ("c", None, 1)}
    for found in (once, one_row_each(rows, "key", max_repeated=1)):
        assert found.count() == 4 and set(map(tuple, found.collect())) == expected


def test_white_space_of_every_kind_goes(spark):
    texts = spark.createDataFrame([(" \t\n\x0b\f\ra b\t c\r\n ",), ("",), (" ",), (None,)], "t string")
    assert [r[0] for r in texts.select(strip_text(texts["t"])).collect()] == ["a b\t c", "", "", None]
