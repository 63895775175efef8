import random

from pyspark.sql import functions as F

from emporium.operators.first_wins import accept_first_unique


def brute_force(rows):
    emails, phones, out = set(), set(), {}
    for key, _, email, phone in sorted(rows, key=lambda r: r[1]):
        ok = (email is None or email not in emails) and (phone is None or phone not in phones)
        out[key] = ok
        if ok:
            if email is not None:
                emails.add(email)
            if phone is not None:
                phones.add(phone)
    return out


def test_matches_sequential_greedy(spark):
    rnd = random.Random(3)
    for trial in range(3):
        rows = []
        for i in range(200):
            email = f"e{rnd.randint(0, 60)}" if rnd.random() > 0.1 else None
            phone = f"p{rnd.randint(0, 60)}" if rnd.random() > 0.1 else None
            rows.append((i, rnd.random(), email, phone))
        df = spark.createDataFrame(rows, "key long, ord double, email string, phone string")
        got = {r.key: r.accepted for r in accept_first_unique(df, "key", "ord", ["email", "phone"]).collect()}
        assert got == brute_force(rows)


def test_chain_needs_rounds(spark):
    # A blocks B through an email; B is rejected so it blocks nobody: C (sharing B's phone) is accepted.
    rows = [(1, 1.0, "x", "p1"), (2, 2.0, "x", "p2"), (3, 3.0, "y", "p2"), (4, 4.0, "y", "p3")]
    df = spark.createDataFrame(rows, "key long, ord double, email string, phone string")
    got = {r.key: r.accepted for r in accept_first_unique(df, "key", "ord", ["email", "phone"]).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}


def test_struct_order(spark):
    rows = [(1, 1, 5, "a", "b"), (2, 0, 9, "a", "c")]
    df = spark.createDataFrame(rows, "key long, batch_no int, line_no long, email string, phone string")
    df = df.withColumn("o", F.struct("batch_no", "line_no"))
    got = {r.key: r.accepted for r in accept_first_unique(df, "key", "o", ["email", "phone"]).collect()}
    assert got == {1: False, 2: True}
