"""Pseudonymised copies keep rows, equality and joins, and show no original value."""

import hashlib
import hmac

from pyspark.sql import functions as F

from emporium.plans.pseudonyms import NAMES_AND_CONTACTS, _key, id_pseudonym, pseudonymised, text_pseudonym
from emporium.sources.feeds import Feeds

SECRET = b"made up for the test"


def test_text_pseudonyms_are_standard_keyed_hashes(spark):
    values = ["Ana", "ana", "Zoë ", "", " \t", None]
    rows = spark.createDataFrame([(v,) for v in values], "email string").withColumn("p", text_pseudonym("email", SECRET)).collect()
    wanted = [hmac.new(_key(SECRET, "email"), v.encode(), hashlib.sha256).hexdigest() if v and v.strip() else v for v in values]
    assert [r.p for r in rows] == wanted


def test_ids_never_fall_together(spark):
    edges = [0, -1, 1 << 32, (1 << 32) - 1, (1 << 63) - 1, -(1 << 63), None]
    ids = spark.range(20000).unionByName(spark.createDataFrame([(i,) for i in edges], "id bigint")).distinct()
    rows = ids.select("id", id_pseudonym("id", SECRET).alias("p"), id_pseudonym("id", b"other").alias("q")).collect()
    assert len({r.p for r in rows}) == len(rows) == 20006
    assert all((r.p is None) == (r.id is None) for r in rows)
    assert sum(r.p == r.id or r.p == r.q for r in rows if r.id is not None) == 0


def test_copies_keep_rows_and_joins(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    copies = pseudonymised(feeds, SECRET)
    originals = {"customer_feed": feeds.customers, "order_feed": feeds.orders, "cart_feed": feeds.carts, "review_feed": feeds.reviews}
    changed = {"customer_feed": ["id", "birthdate", *NAMES_AND_CONTACTS]}
    for name, original in originals.items():
        kept = [c for c in original.columns if c not in changed.get(name, ["customer_id"])]
        assert copies[name].schema.simpleString() == original.schema.simpleString()
        assert copies[name].select(kept).exceptAll(original.select(kept)).isEmpty()
        assert copies[name].count() == original.count()
    both = feeds.customers.select("line_no", *NAMES_AND_CONTACTS, "id").join(
        copies["customer_feed"].select("line_no", *[F.col(c).alias(f"new_{c}") for c in [*NAMES_AND_CONTACTS, "id"]]), "line_no").distinct()
    for c in [*NAMES_AND_CONTACTS, "id"]:
        n = both.agg(F.countDistinct(c), F.countDistinct(f"new_{c}"), F.countDistinct(c, f"new_{c}")).first()
        assert n[0] == n[1] == n[2]
    joined = [o.join(c.select(F.col("id").alias("customer_id")).distinct(), "customer_id").count()
              for o, c in ((feeds.orders, feeds.customers), (copies["order_feed"], copies["customer_feed"]))]
    assert joined[0] == joined[1] > 0


def test_birthdates_keep_only_their_year(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    dates = ["1980-05-17", "1980-02-30", "17.05.1980", " ", None]
    feeds.customers = feeds.customers.limit(1).drop("birthdate").crossJoin(
        spark.createDataFrame([(d,) for d in dates], "birthdate string")).select(*feeds.customers.columns)
    got = [r.birthdate for r in pseudonymised(feeds, SECRET)["customer_feed"].collect()]
    assert sorted(got, key=str) == sorted(["1980-01-01", "invalid", "invalid", " ", None], key=str)
