"""Properties of the upsert and the history over generated loads."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.operators import history as hist
from candlewick.operators import merge
from candlewick.schemas import PRICE_HISTORY, RAW_PRICES
from helpers import D, day

STAMPS = [None] + [dt.datetime(2025, 3, 10, h) for h in range(4)]

rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "b"]), st.integers(1, 4),
              st.one_of(st.none(), st.integers(0, 30).map(str)), st.sampled_from(STAMPS)),
    min_size=0, max_size=12)


def frame(spark, data):
    return spark.createDataFrame([(s, day(n), None, None, None, D(c), None, None, t) for s, n, c, t in data], RAW_PRICES)


def unique_keys(data):
    seen, out = set(), []
    for r in data:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            out.append(r)
    return out


def as_rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(target=rows, batch=rows)
def test_upsert_replay_changes_nothing(spark, target, batch):
    once = merge.upsert(frame(spark, target), frame(spark, unique_keys(batch)))
    twice = merge.upsert(once, frame(spark, unique_keys(batch)))
    assert as_rows(once) == as_rows(twice)
    assert once.count() == len(target) + len({(s, n) for s, n, *_ in unique_keys(batch)}
                                             - {(s, n) for s, n, *_ in target})


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(loads=st.lists(rows, min_size=1, max_size=3))
def test_snapshots_keep_type_two_rules(spark, loads):
    """Loads with unique keys (the raw table's declared key) never give a key two
    open versions or overlapping versions."""
    loads = [unique_keys(load) for load in loads]
    history = spark.createDataFrame([], PRICE_HISTORY)
    for load in loads:
        history = spark.createDataFrame(hist.price_history_snapshot(history, frame(spark, load)).collect(), PRICE_HISTORY)
    again = hist.price_history_snapshot(history, frame(spark, loads[-1]))
    assert as_rows(again) == as_rows(history)
    assert hist.history_integrity_check(history).collect() == []
    per_key = {}
    for r in history.where(F.col("valid_to").isNull()).collect():
        per_key.setdefault((r.symbol, r.price_date), set()).add(r.updated_at)
    assert all(len(stamps) == 1 for stamps in per_key.values())
