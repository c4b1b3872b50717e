"""Differential tests of the custom operators against brute-force Python versions on
small generated inputs (nulls, same-day events, repeated keys, tiny blocks)."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.operators.joins import cumulative_asof_join
from tallyframe.operators.windows import fill_sections

BASE = dt.datetime(2022, 1, 1)

events_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(0, 6),
        st.integers(0, 23),
        st.one_of(st.none(), st.integers(-500, 500)),
    ),
    max_size=25,
)
checkpoints_strategy = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 6)), max_size=12)


@settings(max_examples=20, deadline=None)
@given(events_strategy, checkpoints_strategy)
def test_cumulative_asof_join_matches_brute_force(spark, events, checkpoints):
    ev = spark.createDataFrame(
        [(k, BASE + dt.timedelta(days=d, hours=h), None if v is None else Decimal(v)) for k, d, h, v in events],
        "k bigint, t timestamp_ntz, v decimal(18,2)",
    )
    ck = spark.createDataFrame(
        [(i, k, BASE + dt.timedelta(days=d)) for i, (k, d) in enumerate(checkpoints)],
        "id int, k bigint, at timestamp_ntz",
    )
    out = cumulative_asof_join(ck, ev, "k", "at", "t", "v", "total", "n", keep_unmatched=True).collect()
    got = {r["id"]: (r["total"], r["n"]) for r in out}
    matched = {r["id"] for r in cumulative_asof_join(ck, ev, "k", "at", "t", "v", "total", "n").collect()}
    want = {}
    for i, (k, d) in enumerate(checkpoints):
        hits = [v for kk, dd, _, v in events if kk == k and dd <= d and v is not None]
        want[i] = (Decimal(sum(hits)), len(hits))
    assert got == want
    assert matched == {i for i, (_, n) in want.items() if n > 0}


rows_strategy = st.lists(st.tuples(st.integers(0, 1), st.booleans(), st.one_of(st.none(), st.integers(1, 9))), max_size=30)


@settings(max_examples=20, deadline=None)
@given(rows_strategy, st.integers(1, 5))
def test_fill_sections_matches_brute_force(spark, rows, block):
    data = []
    for pos, (src, header, label) in enumerate(rows):
        data.append((f"s{src}", pos, header, label))
    df = spark.createDataFrame(data, "source string, row_no bigint, h boolean, label int")
    out = fill_sections(df, F.col("h"), {"lab": F.col("label")}, block_size=block).collect()
    got = {(r["source"], r["row_no"]): (r["header_row_no"], r["lab"]) for r in out}
    want = {}
    last = {}
    for src, pos, header, label in sorted(data, key=lambda x: (x[0], x[1])):
        if header:
            last[src] = (pos, label)
        want[(src, pos)] = last.get(src, (None, None))
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(-20, 20))), max_size=40))
def test_exact_quantiles_match_numpy(spark, rows):
    import numpy as np

    from tallyframe.operators.stats import exact_quantiles

    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r["g"]: [r[f"q{int(p * 100):02d}"] for p in probs] for r in exact_quantiles(df, "v", probs, "g").collect()}
    want = {}
    for g in {g for g, v in rows if v is not None}:
        vals = np.array(sorted(v for gg, v in rows if gg == g and v is not None), dtype=float)
        want[g] = [float(np.quantile(vals, p)) for p in probs]
    assert set(got) == set(want)
    for g in want:
        assert np.allclose(got[g], want[g])


loan_book = st.tuples(
    st.lists(st.tuples(st.integers(1, 4), st.integers(0, 40), st.integers(1, 6)), min_size=1, max_size=14),
    st.lists(
        st.tuples(st.integers(1, 5), st.integers(0, 45), st.integers(0, 23), st.one_of(st.none(), st.integers(1, 30))),
        max_size=30,
    ),
    st.lists(st.one_of(st.none(), st.integers(0, 50)), min_size=4, max_size=4),
)


def _brute_force_overdue(plan, payments, closed, include_unpaid, as_of):
    """The overdue rules spelled out row by row."""
    inst = {}
    for k, d, total in plan:
        key = (k, BASE + dt.timedelta(days=d))
        inst[key] = max(inst.get(key, Decimal(0)), Decimal(total * 10))
    distinct = {(k, BASE + dt.timedelta(days=d, hours=h), v) for k, d, h, v in payments if v is not None}
    rows = []
    for k in sorted({k for k, _ in inst}):
        numbered = 0
        for (kk, at) in sorted(x for x in inst if x[0] == k):
            paid = [Decimal(v) for pk, t, v in distinct if pk == k and t.date() <= at.date()]
            if not paid and not include_unpaid:
                continue
            numbered += 1
            if as_of is not None and at > as_of:
                continue
            diff = inst[(k, at)] - sum(paid, Decimal(0))
            c = closed.get(k)
            if diff > Decimal("0.01") and (c is None or c >= at):
                rows.append((k, at, diff, numbered, c is not None))
    return sorted(rows)


@settings(max_examples=25, deadline=None)
@given(loan_book, st.booleans())
def test_overdue_matches_brute_force(spark, book, strict):
    from tallyframe.plans import loans

    plan, payments, closed_days = book
    # loan 1 takes every payment of loan 5 as well, so one key holds most rows
    payments = payments + [(1, d, h, v) for k, d, h, v in payments if k == 5]
    closed = {k: (None if d is None else BASE + dt.timedelta(days=d, hours=7)) for k, d in zip(range(1, 5), closed_days)}
    orders = spark.createDataFrame(
        [(k, BASE, BASE, closed[k], 100.0) for k in range(1, 5)], loans.RAW_SCHEMAS["loan_orders"]
    )
    plan_df = spark.createDataFrame(
        [(k, BASE + dt.timedelta(days=d), float(t * 10)) for k, d, t in plan], loans.RAW_SCHEMAS["loan_plan"]
    )
    pay_df = spark.createDataFrame(
        [(k, BASE + dt.timedelta(days=d, hours=h), None if v is None else float(v)) for k, d, h, v in payments],
        loans.RAW_SCHEMAS["loan_payments"],
    )
    as_of = BASE + dt.timedelta(days=30) if strict else None
    out = loans.overdue_instalments(orders, plan_df, pay_df, include_unpaid=strict, as_of=as_of).collect()
    got = sorted((r["order_id"], r["plan_at"], r["sum_diff"], r["n_payment"], r["is_closed"]) for r in out)
    assert got == _brute_force_overdue(plan, payments, closed, strict, as_of)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 50)), max_size=40), st.integers(1, 6))
def test_max_before_matches_brute_force(spark, values, block):
    from tallyframe.operators.windows import max_before

    df = spark.createDataFrame(list(enumerate(values)), "p long, v long")
    got = {r["p"]: r["m"] for r in max_before(df, "v", "p", name="m", block_size=block).collect()}
    want = {}
    for i in range(len(values)):
        earlier = [v for v in values[:i] if v is not None]
        want[i] = max(earlier) if earlier else None
    assert got == want
