"""Data-quality checks."""

from __future__ import annotations

import datetime as dt

from candlewick.operators import quality as q
from candlewick.schemas import RAW_PRICES
from helpers import D


def test_checks_on_a_small_id_column(spark):
    ids = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "id bigint")
    v = q.verdict(q.not_null_failures(ids, "id")).collect()[0]
    assert (v.failures, v.should_warn, v.should_error) == (2, True, True)
    assert [(r.unique_field, r.n_records) for r in q.unique_failures(ids, "id").collect()] == [(1, 3)]
    assert q.duplicate_key_count(ids, ["id"]).collect()[0].dup_keys == 2
    empty = spark.createDataFrame([], "id bigint")
    assert q.verdict(q.not_null_failures(empty, "id")).collect()[0].failures == 0


def test_null_profile_and_recent_count(spark):
    raw = spark.createDataFrame([
        ("A", dt.date(2025, 1, 1), None, None, None, D("1"), None, None, None),
        ("A", dt.date(2025, 12, 31), None, None, None, None, None, None, dt.datetime(2026, 1, 1)),
    ], RAW_PRICES)
    profile = {r.column_name: (r.null_rows, r.total_rows) for r in q.null_profile(raw).collect()}
    assert profile["close"] == (1, 2) and profile["symbol"] == (0, 2) and len(profile) == 9
    recent = q.recent_count(raw, days=30).collect()[0]
    assert (recent.as_of, recent.recent_rows) == (dt.date(2026, 1, 1), 1)
    empty = q.null_profile(spark.createDataFrame([], RAW_PRICES)).collect()
    assert len(empty) == 9 and all(r.null_rows == 0 and r.total_rows == 0 for r in empty)


def test_staged_key_check_sees_folded_symbols(spark):
    raw = spark.createDataFrame([("abc", dt.date(2025, 1, 1), *[None] * 7), ("ABC", dt.date(2025, 1, 1), *[None] * 7)],
                                RAW_PRICES)
    v = q.staged_duplicate_keys(raw).collect()[0]
    assert (v.failures, v.should_error) == (1, True)
    assert q.price_key_duplicates(raw).count() == 0
