"""Url verdicts and archives on made-up pages."""

import pytest

from emporium.llm import link_trust, warc
from emporium.session import work_dir
from pyspark.sql import functions as F

PAGES = "page_id bigint, url string, html string"


def test_rules_and_trust(spark):
    def link(*hosts):
        return "".join(f'<a class=x href="https://{h}/p">x</a> <a href="/own">y</a>' for h in hosts)

    rows = [(1, "http://A.com/x?q", link("good.org")), (2, "http://www.example.com/en/1", ""), (3, "http://example.com/en/", ""),
            (4, "http://b.net/es/", None), (5, "http://spam.org/", link("b.net", "GOOD.org")), (6, "http://good.org", None),
            (7, None, None), (8, "no scheme", ""), (9, "http://far.org/", link("spam.org")), (9, "http://far.org/", ""),
            (10, "http://notnet/es/", ""), (11, "http://net?es/", ""), (12, "http://c.net/fr/", ""), (13, "http://c.net/en/", ""),
            (14, "http://c.net/de/", "")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], PAGES + ", host string")
    got = {r.page_id: tuple(r)[1:] for r in link_trust.judge_urls(pages).collect()}
    assert got[1] == ("a.com", "/x", "com/", "allow")
    assert got[2] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[3] == ("example.com", "/en/", "example.com/en/", "block")
    assert got[4] == ("b.net", "/es/", "net/es/", "block")
    assert got[5] == ("spam.org", "/", None, "block")  # links to a blocked host
    assert got[6] == ("good.org", "", None, "allow")
    assert got[7] == got[8] == ("", "", None, "allow")
    assert got[9][3] == "block"
    assert got[10][2] is None and got[11] == ("net", "", None, "allow")
    assert got[12][3] == "block" and got[13][3] == got[14][3] == "allow"  # most of the host is not blocked
    assert link_trust.judge_urls(pages.limit(0)).collect() == []


def test_trust_reaches_every_host_however_many_seeds(spark):
    links = spark.createDataFrame([("near.org", "bad.org", 1), ("far.org", "near.org", 1), ("good.org", "x.org", 1),
                                   ("x.org", "y.org", 1), ("y.org", "x.org", 1), ("y.org", "z.org", 9)],
                                  "source string, target string, n bigint")
    # One seed stands for three million allowed hosts without links.
    seeds = spark.createDataFrame([("bad.org", 0.0, 1.0), ("good.org", 1.0, 0.0), ("rest.com", 3e6, 0.0)],
                                  "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in link_trust.spread_trust(links, seeds).collect()}
    assert got["near.org"] == (0, pytest.approx(0.85)) and got["far.org"] == (0, pytest.approx(0.85 ** 2))
    x = 0.85 / (1 - 0.85 ** 2 / 10)
    assert got["x.org"][0] == pytest.approx(x, rel=1e-5) and got["z.org"][0] == pytest.approx(x * 0.85 ** 2 * 0.9, rel=1e-5)


def test_partly_blocked_hosts_pass_on_distrust(spark):
    rows = [(1, "http://c.net/fr/", ""), (2, "http://c.net/en/", ""), (3, "http://c.net/de/", ""),
            (4, "http://fan.org/", '<a href="http://c.net/fr/">x</a>'), (5, "http://d.net/es/", ""), (6, "http://d.net/fr/", ""),
            (7, "http://d.net/en/", ""), (8, "http://other.org/", "")]
    got = {r.page_id: r.verdict for r in link_trust.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[4] == "block"
    assert got[1] == "block" and got[2] == got[3] == got[8] == "allow"
    assert got[5] == got[6] == got[7] == "block"  # most of the host is blocked


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    rows = [(i, f"http://h{i % 5}.org/{i % 7}", f"page {i % 9} é\r\n\r\n") for i in range(40)]
    rows += [(100, None, None), (101, "http://h1.org/\r\nX: 1", ""), (None, "odd", ""), (102, "odd", "once"), (102, "odd", "once")]
    pages = spark.createDataFrame(rows, PAGES)
    archive = warc.write_archive(pages, work_dir(spark, "test"))
    keys = pages.select(warc.capture_key(F.col("url")).alias("key"))
    got = warc.read_records(warc.find_captures(archive, keys)).collect()
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    expected = [(p, "response" if last[h or ""] == p else "revisit", len((h or "").encode()), warc.sha1_base32((h or "").encode()),
                 None if last[h or ""] == p else last[h or ""], (h or "").encode() if last[h or ""] == p else b"")
                for p, _, h in rows]
    assert sorted(map(repr, (tuple(r)[:5] + (bytes(r.payload),) for r in got))) == sorted(map(repr, expected))

    wanted = spark.createDataFrame([("org,h3)/3",), ("unknown",), (None,)], "key string")
    assert {r.page_id for r in warc.find_captures(archive, wanted).collect()} == {i for i in range(40) if i % 5 == 3 and i % 7 == 3}
    empty = warc.write_archive(pages.limit(0), work_dir(spark, "test"))
    assert warc.find_captures(empty, wanted).collect() == []


def test_equal_payloads_below_the_limit_are_stored_each(spark):
    pages = spark.createDataFrame([(1, "a", "xx"), (2, "b", "xx"), (3, "c", "yyyy"), (4, "d", "yyyy")], PAGES)
    archive = warc.write_archive(pages, work_dir(spark, "test"), min_revisit_bytes=3)
    got = warc.read_records(warc.find_captures(archive, pages.select(F.col("url").alias("key")))).collect()
    assert {r.page_id: r.refers_to for r in got} == {1: None, 2: None, 3: 4, 4: None}
