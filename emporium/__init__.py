"""emporium: a retail warehouse on Apache Spark.

Raw shop feeds (customers, products, order lines, reviews, carts, stock counts)
are validated, normalised into an operational model with stable surrogate keys,
loaded insert-only into a star schema, and reported on.  Every job is a
DataFrame plan that Spark partitions and shuffles; nothing passes whole through
the driver.
"""

__all__ = ["session", "schemas"]
