"""A copy of the customer data in which nobody can be recognised, while joins and counts stay as they are.

Text becomes its keyed hash (HMAC-SHA-256), with a key of its own for each
column.  Customer ids are encrypted by a keyed permutation of all 64-bit
numbers, so two ids never fall together, however many there are.  Both depend on
a secret alone: copies made with the same secret fit each other, and without it
no value can be guessed and checked.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import is_missing, iso_date
from emporium.session import work_dir
from emporium.sources.feeds import Feeds
from emporium.sources.tables import materialize_many

NAMES_AND_CONTACTS = ["firstname", "lastname", "email", "phone", "address", "postal"]
HALF = (1 << 32) - 1
PASSES = 10


def _keyed_hash(key: bytes, message: Column) -> Column:
    """HMAC-SHA-256 in hexadecimal digits, as RFC 2104 defines it."""
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def _key(secret: bytes, purpose: str) -> bytes:
    return hmac.new(secret, purpose.encode(), hashlib.sha256).digest()


def text_pseudonym(column: str, secret: bytes) -> Column:
    """The keyed hash of a text column; null and blank values stay."""
    value = F.col(column)
    return F.when(is_missing(value), value).otherwise(_keyed_hash(_key(secret, column), F.encode(value, "UTF-8")))


def id_pseudonym(column: str, secret: bytes) -> Column:
    """Encrypt a 64-bit id: its halves are mixed in turn (a Feistel network), which can be undone, so none collide."""
    value = F.col(column).cast("bigint")
    left, right = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(HALF))
    key = _key(secret, "customer id")

    def mix(halves: Column, number: Column) -> Column:
        digits = _keyed_hash(key, F.encode(F.concat_ws(":", number, halves["right"]), "UTF-8"))
        mask = F.conv(F.substring(digits, 1, 8), 16, 10).cast("bigint")
        return F.struct(halves["right"].alias("left"), halves["left"].bitwiseXOR(mask).alias("right"))

    mixed = F.aggregate(F.array(*[F.lit(i) for i in range(PASSES)]), F.struct(left.alias("left"), right.alias("right")), mix,
                        lambda halves: F.shiftleft(halves["left"], 32).bitwiseOR(halves["right"]))
    return F.when(value.isNotNull(), mixed)


def birth_year_only(column: str) -> Column:
    """The first day of the year of birth; ``invalid`` for text that is no date; null and blank values stay."""
    value = F.col(column)
    year = F.concat(F.substring(value, 1, 4), F.lit("-01-01"))
    return F.when(is_missing(value), value).when(iso_date(value).isNotNull(), year).otherwise(F.lit("invalid"))


def pseudonymised(feeds: Feeds, secret: bytes) -> dict[str, DataFrame]:
    """The customer, order, cart and review feeds with pseudonyms, row for row.

    One pass over each feed without a shuffle.  The secret is part of the query
    plan, so keep event logs of the run as closely as the originals.  Review
    comments are copied as written.
    """
    customers = feeds.customers.withColumns(
        {c: text_pseudonym(c, secret) for c in NAMES_AND_CONTACTS}
        | {"id": id_pseudonym("id", secret), "birthdate": birth_year_only("birthdate")})
    others = {"order_feed": feeds.orders, "cart_feed": feeds.carts, "review_feed": feeds.reviews}
    return {"customer_feed": customers} | {
        name: df.withColumn("customer_id", id_pseudonym("customer_id", secret)) for name, df in others.items()}


def pseudonymised_copy_job(spark: SparkSession, feed_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write the four copies and return that of the customers.

    Pass the secret of earlier copies to make this one fit them; otherwise a
    new one is drawn and forgotten, and this copy stands alone.
    """
    copies = pseudonymised(Feeds(spark, feed_dir), secret or secrets.token_bytes(32))
    return materialize_many(copies, work_dir(spark, "pseudonymised"))["customer_feed"]
