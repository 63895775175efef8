import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.ids import expand_copies, number_rows


def test_number_rows_matches_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 5), i * 3 + rnd.randint(0, 2)) for i in range(3000)]
    df = spark.createDataFrame(rows, "batch_no int, line_no long").repartition(7)
    expected = {(b, l): i + 1 for i, (b, l) in enumerate(sorted(rows))}
    for width in [1, 16, 1 << 20]:
        got = {(r.batch_no, r.line_no): r.id for r in number_rows(df, ["batch_no", "line_no"],
                                                                  bucket_width=width).collect()}
        assert got == expected


def test_number_rows_continues_after_start(spark):
    df = spark.createDataFrame([(5,), (1,), (3,)], "k long")
    got = sorted((r.k, r.id) for r in number_rows(df, ["k"], start=10).collect())
    assert got == [(1, 11), (3, 12), (5, 13)]


def test_copies_take_consecutive_ids_and_hot_groups_split(spark):
    df = spark.createDataFrame([(1, 3), (2, 1), (3, 40)], "line_no long, copies long")
    numbered = number_rows(df, ["line_no"], copies_col="copies")
    expanded = expand_copies(numbered, "copies", "id", chunk=8)
    got = sorted((r.line_no, r.id) for r in expanded.collect())
    assert [i for _, i in got] == list(range(1, 45))
    assert sum(1 for ln, _ in got if ln == 3) == 40


def test_empty_input(spark):
    df = spark.createDataFrame([], "batch_no int, line_no long")
    assert number_rows(df, ["batch_no", "line_no"]).count() == 0


def test_same_ids_whatever_the_partitioning(spark):
    rows = [(i % 4, i) for i in range(500)]
    a = number_rows(spark.createDataFrame(rows, "batch_no int, line_no long").repartition(1),
                    ["batch_no", "line_no"], bucket_width=8)
    b = number_rows(spark.createDataFrame(rows, "batch_no int, line_no long").repartition(11),
                    ["batch_no", "line_no"], bucket_width=8)
    assert sorted(a.collect()) == sorted(b.collect())
    w = Window.orderBy("batch_no", "line_no")
    ref = spark.createDataFrame(rows, "batch_no int, line_no long").withColumn("id", F.row_number().over(w))
    assert sorted(a.collect()) == sorted(ref.collect())
