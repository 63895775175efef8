"""Available stock from two streams: any split into arrivals, stops within a micro-batch and restarts."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException

from emporium.schemas import INVENTORY_FEED, ORDER_FEED
from emporium.session import work_dir
from emporium.sources.keyed import KeyedTable
from emporium.streaming import stock

from tests import feeds as made_up


def made_up_arrivals():
    rng = random.Random(4)
    at = lambda: dt.datetime(2022, 1, 1) + dt.timedelta(days=rng.randrange(120))
    counts = [(n, rng.randrange(6), rng.choice([None, 5, 9, 30]), at(), at()) for n in range(60)]
    lines = []
    for n in range(300):
        line = list(made_up.line(n, 1, rng.choice([0, 0, 0, 1, 2, 3, 8]), n, quantity=rng.randrange(1, 4),
                                 order_date=rng.choice(["2022-01-05"] * 5 + ["5/1/22"])))
        lines.append((*line[:-1], at()))
    return counts + counts[::7], lines + lines[::5]


def expected(counts, lines):
    latest = {}
    for count_id, product, quantity, counted_at, _ in counts:
        if quantity is not None:
            latest[product] = max(latest.get(product, (dt.datetime.min, 0, 0)), (counted_at, count_id, quantity))
    sold = {p: sum(line[4] for line in set(lines) if line[2] == p and line[3] == "2022-01-05" and line[-1] > at)
            for p, (at, _, _) in latest.items()}
    return {(p, quantity, at, sold[p], quantity - sold[p]) for p, (at, _, quantity) in latest.items()}


@pytest.mark.parametrize("splits", [(4, 2), (1, 5)])
def test_any_split_and_a_restart_give_the_same_stock(spark, monkeypatch, splits):
    counts, lines = made_up_arrivals()
    folder = work_dir(spark, "available")
    streams = []
    for name, rows, schema, parts in (("counts", counts, INVENTORY_FEED, splits[0]), ("lines", lines, ORDER_FEED, splits[1])):
        for i in range(parts):
            spark.createDataFrame(rows[i::parts], schema).coalesce(1).write.mode("append").parquet(f"{folder}/in/{name}")
        streams.append(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in/{name}"))
    merge, stops = KeyedTable.merge, [2]

    def stopping(self, incoming, version, combine):
        if version in stops:
            stops.remove(version)
            raise OSError("stopped before the stock was written")
        merge(self, incoming, version, combine)
    monkeypatch.setattr(KeyedTable, "merge", stopping)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        stock.start_available_stock(*streams, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    stock.start_available_stock(*streams, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    got = stock.read_available_stock(spark, f"{folder}/out").collect()
    assert len(got) == len({r.product_id for r in got}) and {tuple(r) for r in got} == expected(counts, lines)
