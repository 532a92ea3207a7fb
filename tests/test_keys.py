"""The combined (time, seq) order key sorts exactly like the pair."""

import datetime as dt
import random

from roadpulse.operators.ranking import time_seq_key


def test_time_seq_key_orders_like_the_pair(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 3, 3, 10, 30)
    rows = []
    for _ in range(300):
        t = base + dt.timedelta(seconds=rnd.choice([0, 1, 2]), microseconds=rnd.choice([0, 1, 999999]))
        seq = rnd.choice([-(2**63), -1, 0, 1, 2**63 - 1, rnd.randint(-(10**12), 10**12)])
        rows.append((t, seq))
    rows.append((dt.datetime(1960, 1, 1), 5))
    df = spark.createDataFrame(rows, "time timestamp_ntz, seq long").withColumn("k", time_seq_key())
    got = [(r.time, r.seq) for r in df.orderBy("k").collect()]
    assert got == sorted(rows)
