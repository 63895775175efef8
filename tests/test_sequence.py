import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.sequence import neighbour_values, running_sum


def sample(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(600):
        key = 1 if i % 3 == 0 else rnd.randint(2, 20)          # key 1 holds a third of the rows
        rows.append((key, rnd.randint(0, 3), i * 7 + rnd.randint(0, 5), rnd.choice(["a", "b", None]), rnd.randint(0, 2)))
    return spark.createDataFrame(rows, "k long, batch_no int, line_no long, v string, n int")


def test_neighbours_match_windows(spark):
    df = sample(spark)
    w = Window.partitionBy("k").orderBy("batch_no", "line_no")
    expected = df.select("k", "batch_no", "line_no", F.lag("v").over(w).alias("p_v"),
                         F.lag(F.lit(1)).over(w).isNotNull().alias("p_exists"),
                         F.lead("v").over(w).alias("n_v"), F.lead(F.lit(1)).over(w).isNotNull().alias("n_exists"))
    for width in [4, 64, 1 << 20]:
        prev = neighbour_values(df, "k", ["batch_no", "line_no"], ["v"], "p_", bucket_width=width)
        both = neighbour_values(prev, "k", ["batch_no", "line_no"], ["v"], "n_", following=True, bucket_width=width)
        got = both.select("k", "batch_no", "line_no", "p_v", "p_exists", "n_v", "n_exists")
        assert sorted(got.collect()) == sorted(expected.collect())


def test_running_sum_matches_window(spark):
    df = sample(spark)
    w = Window.partitionBy("k").orderBy("batch_no", "line_no").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("k", "batch_no", "line_no", F.sum("n").over(w).alias("s"))
    for width in [4, 1 << 20]:
        got = running_sum(df, "k", ["batch_no", "line_no"], "n", "s", bucket_width=width)
        assert sorted(got.select("k", "batch_no", "line_no", "s").collect()) == sorted(expected.collect())
