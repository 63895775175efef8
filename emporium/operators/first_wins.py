"""First-wins uniqueness over several keys at once.

Rows are taken in a given order.  A row is accepted unless an earlier
*accepted* row shares a value with it in any of the key columns; a rejected
row blocks nobody.  With one key this is simply "first row per value".  With
two keys (email and phone) acceptance depends on earlier decisions, so it is
resolved in rounds:

* rows that share no key value with any other row are accepted at once;
* for the contested rest, each round aggregates, per key value, the earliest
  accepted and the earliest undecided row, and joins those back: a row with an
  earlier accepted neighbour is rejected, and a row that is the earliest
  undecided holder of all its values (with no accepted one) is accepted.

Every round decides at least the earliest undecided row, and in practice a
handful of rounds decide everything.  No pairs are formed, so a value shared by
a huge number of rows costs one aggregate row per value.  Each round's state is
written to the shared checkpoint folder, which keeps lineage short and lets a
lost executor recompute from the last round instead of from the raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import work_dir
from emporium.sources.tables import materialize

UNDECIDED, ACCEPTED, REJECTED = 0, 1, 2


def accept_first_unique(rows: DataFrame, row_key: str, order: str, keys: Sequence[str],
                        max_rounds: int = 10_000) -> DataFrame:
    """Return ``(row_key, accepted)`` for every row of ``rows``.

    ``order`` names a sortable column (a struct of the ordering fields is
    fine) that is unique per row; ``keys`` are the columns whose values must
    end up unique among accepted rows.  Null key values never conflict.
    """
    base = rows.select(row_key, order, *keys)

    contested_flags = []
    for k in keys:
        shared = (base.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("_n"))
                  .where("_n > 1").select(k, F.lit(True).alias(f"_shared_{k}")))
        contested_flags.append(shared)
    flagged = base
    for k, shared in zip(keys, contested_flags):
        flagged = flagged.join(shared, k, "left")
    contested_cond = F.lit(False)
    for k in keys:
        contested_cond = contested_cond | F.coalesce(F.col(f"_shared_{k}"), F.lit(False))
    folder = work_dir(rows.sparkSession, "first-wins")
    flagged = materialize(flagged.withColumn("_contested", contested_cond)
                          .drop(*[f"_shared_{k}" for k in keys]), "flagged", folder)

    free = flagged.where(~F.col("_contested")).select(row_key, F.lit(True).alias("accepted"))

    state = materialize(flagged.where(F.col("_contested"))
                        .select(row_key, order, *keys, F.lit(UNDECIDED).alias("_status")), "round0", folder)
    rounds = 0
    while state.where(F.col("_status") == UNDECIDED).limit(1).count() > 0:
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError("first-wins resolution did not converge")
        nxt = state
        for k in keys:
            per_value = (state.where(F.col(k).isNotNull()).groupBy(k).agg(
                F.min(F.when(F.col("_status") == ACCEPTED, F.col(order))).alias(f"_acc_{k}"),
                F.min(F.when(F.col("_status") == UNDECIDED, F.col(order))).alias(f"_und_{k}")))
            nxt = nxt.join(per_value, k, "left")
        blocked = F.lit(False)
        earliest = F.lit(True)
        for k in keys:
            blocked = blocked | F.coalesce(F.col(f"_acc_{k}") < F.col(order), F.lit(False))
            earliest = earliest & (F.col(k).isNull() | (F.col(f"_und_{k}") == F.col(order)))
        status = (F.when(F.col("_status") != UNDECIDED, F.col("_status"))
                  .when(blocked, F.lit(REJECTED))
                  .when(earliest, F.lit(ACCEPTED))
                  .otherwise(F.lit(UNDECIDED)))
        nxt = nxt.select(row_key, order, *keys, status.alias("_status"))
        state = materialize(nxt, f"round{rounds}", folder)

    decided = state.select(row_key, (F.col("_status") == ACCEPTED).alias("accepted"))
    return free.unionByName(decided)
