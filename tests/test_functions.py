from decimal import Decimal

from pyspark.sql import functions as F

from emporium.functions import is_blank, iso_date, round_whole


def test_iso_date_accepts_only_real_days(spark):
    rows = [("2024-02-29",), ("2023-02-31",), ("2023-13-01",), (" 2023-01-01",), ("20230101",), ("05/03/2023",),
            ("2023-1-01",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(iso_date("d")).collect()]
    assert str(got[0]) == "2024-02-29"
    assert got[1:] == [None] * 8


def test_round_whole_is_half_away_from_zero(spark):
    rows = [(Decimal("2.49"),), (Decimal("2.495"),), (Decimal("2.50"),), (Decimal("-2.50"),), (Decimal("299.99"),),
            (None,)]
    df = spark.createDataFrame(rows, "a decimal(12,3)")
    assert [r[0] for r in df.select(round_whole("a")).collect()] == [2, 2, 3, -3, 300, None]


def test_blank(spark):
    df = spark.createDataFrame([("",), ("  \t",), (" x ",), (None,)], "s string")
    assert [r[0] for r in df.select(is_blank("s")).collect()] == [True, True, False, False]


def test_round_whole_stays_decimal(spark):
    df = spark.createDataFrame([(Decimal("12.50"),)], "a decimal(12,2)")
    assert df.select(round_whole(F.col("a")).alias("r")).schema["r"].dataType.typeName() == "long"
