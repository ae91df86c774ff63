"""Moving averages, momentum, the trend flag and the mart."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.operators import serving as sv
from candlewick.schemas import RAW_PRICES
from helpers import D, day, stamp

HALF_UP = decimal.ROUND_HALF_UP


def bars(spark, rows):
    """rows: (symbol, day number, close text or None, stamp or None)."""
    data = [(sym, day(n), None, None, None, D(c), None, None, t or stamp(1)) for sym, n, c, t in rows]
    return spark.createDataFrame(data, RAW_PRICES)


def python_features(rows, sizes=(5, 20, 50), lag=5):
    """Brute-force model: order rows per upper-cased symbol, then average the
    non-NULL closes of each trailing frame and compare with the close ``lag``
    rows back, rounding half up."""
    by_symbol = {}
    for sym, n, close, t in rows:
        by_symbol.setdefault(sym.upper(), []).append((day(n), sym, D(close), t or stamp(1)))
    out = []
    for sym, items in by_symbol.items():
        items.sort(key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or 0), (r[3] is not None, r[3] or dt.datetime.min)))
        closes = [r[2] for r in items]
        for i, (d, _raw, close, _t) in enumerate(items):
            means = []
            for n in sizes:
                frame = [c for c in closes[max(0, i - n + 1):i + 1] if c is not None]
                means.append((sum(frame) / len(frame)).quantize(decimal.Decimal("1e-12"), HALF_UP) if frame else None)
            p = closes[i - lag] if i >= lag else None
            mom = None
            if close is not None and p is not None and p != 0:
                mom = ((close - p) * 100 / p).quantize(decimal.Decimal("1e-13"), HALF_UP)
            out.append((sym, d, close, *means, mom))
    return out


F1_ROWS = [("AAA", n, c, None) for n, c in
           [(1, "0"), (2, "30"), (3, "10"), (4, None), (5, "20"), (6, "40"),
            (9, "40"), (10, "50"), (11, "5"), (12, None), (13, "1")]]


def test_fixture_values_rounded_to_four_places(spark):
    mart = {r.price_date: r for r in ind.price_mart(bars(spark, F1_ROWS)).collect()}
    expected = {  # day: (sma_5, sma_20, momentum, flag)
        1: ("0", "0", None, 0), 2: ("15", "15", None, 0), 3: ("13.3333", "13.3333", None, 0),
        4: ("13.3333", "13.3333", None, 0), 5: ("15", "15", None, 0), 6: ("25", "20", None, 1),
        9: ("27.5", "23.3333", "33.3333", 1), 10: ("37.5", "27.1429", "400", 1),
        11: ("31", "24.375", None, 1), 12: ("33.75", "24.375", None, 1), 13: ("24", "21.7778", "-97.5", 1),
    }
    four = decimal.Decimal("0.0001")
    for n, (s5, s20, mom, flag) in expected.items():
        row = mart[day(n)]
        assert row.sma_5.quantize(four, HALF_UP) == D(s5)
        assert row.sma_20.quantize(four, HALF_UP) == D(s20)
        assert row.sma_50 == row.sma_20
        assert (row.momentum_5d_pct is None) == (mom is None)
        if mom is not None:
            assert row.momentum_5d_pct.quantize(four, HALF_UP) == D(mom)
        assert row.bull_signal_cross == flag


def test_momentum_keeps_thirteen_digits(spark):
    mart = {r.price_date: r for r in ind.price_mart(bars(spark, F1_ROWS)).collect()}
    assert mart[day(9)].momentum_5d_pct == D("33.3333333333333")
    assert mart[day(3)].sma_5 == D("13.333333333333")


def test_means_round_half_up(spark):
    rows = [("AAA", 1, "0.00000001", None)] + [("AAA", n, "0", None) for n in range(2, 33)]
    last = ind.price_features(bars(spark, rows)).where(F.col("price_date") == day(32)).collect()[0]
    assert last.sma_50 == D("0.000000000313")


def test_features_equal_brute_force_model(spark):
    rng = random.Random(7)
    rows = []
    for sym in ["AAA", "BBB", "bbb", "CCC"]:
        for n in range(1, 90):
            if rng.random() < 0.2:
                continue
            c = None if rng.random() < 0.08 else ("0" if rng.random() < 0.05 else f"{rng.uniform(0.0000001, 90000):.8f}")
            rows.append((sym, n, c, stamp(1, rng.randint(0, 59))))
    rows.append(("CCC", 5, "12.5", stamp(2)))  # a repeated key with a later stamp
    got = ind.price_features(bars(spark, rows)).collect()
    expected = python_features(rows)
    key = lambda r: (r[0], r[1], r[2] is None, r[2] or 0, repr(r[3:]))
    assert sorted((tuple(r) for r in got), key=key) == sorted(expected, key=key)


def test_features_do_not_depend_on_partitioning(spark):
    rows = [(s, n, str(n * 3 % 17), None) for s in ["A", "B", "C"] for n in range(1, 60)]
    df = bars(spark, rows)
    one = sorted(tuple(r) for r in ind.price_features(df.repartition(1)).collect())
    many = sorted(tuple(r) for r in ind.price_features(df.repartition(7).sortWithinPartitions(F.rand(3))).collect())
    assert one == many


def test_flag_is_zero_on_first_five_rows(spark):
    rows = [("AAA", n, str(100 - n), None) for n in range(1, 8)] + [("AAA", n, str(n * 10), None) for n in range(8, 30)]
    mart = ind.price_mart(bars(spark, rows)).collect()
    assert [r.bull_signal_cross for r in mart[:5]] == [0] * 5


def test_mart_is_sorted_by_date_then_symbol(spark):
    rows = [(s, n, "1", None) for s in ["ZZZ", "AAA", "MMM"] for n in (3, 1, 2)]
    mart = ind.price_mart(bars(spark, rows)).collect()
    assert [(r.price_date, r.symbol) for r in mart] == sorted((r.price_date, r.symbol) for r in mart)


def test_staging_folds_case_without_dedup(spark):
    staged = ind.staged_prices(bars(spark, [("abc-usd", 1, "1", None), ("ABC-USD", 1, "2", None)])).collect()
    assert [r.symbol for r in staged] == ["ABC-USD", "ABC-USD"]


def test_feature_plan_has_one_exchange_and_no_python(spark):
    plan = ind.price_features(bars(spark, F1_ROWS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan


def test_symbol_trend_defaults_to_the_longest_symbol(spark):
    rows = [("BBB", n, "1", None) for n in range(1, 4)] + [("AAA", n, "1", None) for n in range(1, 4)] \
        + [("CCC", 1, "1", None)]
    trend = sv.symbol_trend(bars(spark, rows)).collect()
    assert {r.symbol for r in trend} == {"AAA"}
    assert [r.price_date for r in trend] == [day(3), day(2), day(1)]


def test_dashboard_filter_keeps_full_window_context(spark):
    rows = [("AAA", n, str(n), None) for n in range(1, 200)]
    full = {r.price_date: r for r in ind.price_mart(bars(spark, rows)).collect()}
    series = sv.dashboard_series(bars(spark, rows), symbols=["AAA"])
    got = series.collect()
    assert len(got) == 90
    assert all(r.sma_50 == full[r.price_date].sma_50 for r in got)


def test_momentum_leaders_ranks_per_day(spark):
    rows = [(s, n, str(base + n * step), None)
            for s, base, step in [("A", 10, 1), ("B", 10, 2), ("C", 10, 3)] for n in range(1, 10)]
    leaders = sv.momentum_leaders(bars(spark, rows), k=2).where(F.col("price_date") == day(9)).collect()
    assert [(r.rank, r.symbol) for r in sorted(leaders, key=lambda r: r.rank)] == [(1, "C"), (2, "B")]


def test_price_date_gaps_lists_missing_runs(spark):
    rows = [("AAA", n, "1", None) for n in (1, 2, 5, 6, 9)]
    gaps = sorted((r.gap_start, r.gap_end, r.gap_days) for r in sv.price_date_gaps(bars(spark, rows)).collect())
    assert gaps == [(day(3), day(4), 2), (day(7), day(8), 2)]


def test_momentum_of_very_large_closes(spark):
    from candlewick.functions.indicators import momentum_pct

    pairs = [("1000000000000", "3"), ("1000000000001", "3000000000000"), ("2000000000000", "3000000000000"),
             ("99999999999999999999.12345678", "77777777777777777777.00000001"), ("1000000000000", "0"), ("3", "7")]
    df = spark.createDataFrame([(D(c), D(p)) for c, p in pairs], "c decimal(38,8), p decimal(38,8)")
    got = [r[0] for r in df.select(momentum_pct(df.c, df.p)).collect()]
    with decimal.localcontext(prec=80, rounding=decimal.ROUND_HALF_UP):
        exact = [None if D(p) == 0 else ((D(c) - D(p)) * 100 / D(p)).quantize(D("1e-13")) for c, p in pairs]
    assert got == exact


def test_huge_closes_give_exact_results_and_never_fail(spark):
    draw = random.Random(4)
    sizes = {"USUAL": 5, "LARGE": 20, "HUGE": 25, "BOTH": 25}

    def close(symbol):
        value = decimal.Decimal(draw.randrange(10 ** (8 + draw.randrange(sizes[symbol] + 1)))) / 10**8
        return draw.choice([None, decimal.Decimal(0), value, value, value, -value if symbol == "BOTH" else value])

    rows = [(s, n, None if (c := close(s)) is None else f"{c:f}", None) for s in sizes for n in range(1, 130)]
    rows += [("EXACT", n, c, None) for n, c in enumerate(["1" + "0" * 20, "1" + "0" * 22, "1" + "0" * 25, "0.00000001", "3"] * 3, 1)]
    with decimal.localcontext(prec=100):
        expected = python_features(rows)
    columns = ["symbol", "price_date", "close", "sma_5", "sma_20", "sma_50", "momentum_5d_pct"]
    got = [tuple(r[c] for c in columns) for r in ind.price_features(bars(spark, rows)).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_a_close_beyond_the_means_leaves_later_frames_exact(spark):
    junk = [("AAA", n, "9" * 29 if n == 2 else "1.5", None) for n in range(1, 61)]
    features = {r.price_date: r for r in ind.price_features(bars(spark, junk)).collect()}
    assert features[day(6)].sma_5 is None and features[day(6)].sma_50 is None
    assert features[day(7)].sma_5 == D("1.5") and features[day(52)].sma_50 == D("1.5")
    assert features[day(7)].momentum_5d_pct == D("-100")
