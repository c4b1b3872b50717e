import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions import scalars as X
from tallyframe.operators import quality, stats, tables, windows


def test_scalars_parse_dirty_text(spark):
    df = spark.createDataFrame(
        [("1,234", "12.5", "2021-07-05 10:00:00", "Май 2021"), ("n/a", " 1e9 ", "2021-02-30 00:00:00", "Мая 2021"),
         ("", "nan", "-", "Май 21"), (None, "1d", None, None)],
        "a string, b string, c string, d string",
    )
    out = df.select(
        X.parse_grouped_int("a").alias("a"), X.is_number("b").alias("b"),
        X.parse_timestamp("c").alias("c"), X.parse_month_label("d").alias("d"),
    ).collect()
    assert [r["a"] for r in out] == [1234, None, None, None]
    assert [r["b"] for r in out] == [True, True, True, False]
    assert [r["c"] for r in out] == [dt.datetime(2021, 7, 5, 10), None, None, None]
    assert [r["d"] for r in out] == [dt.date(2021, 5, 1), None, None, None]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (99.99,), (None,)], "x double")
    out = [r[0] for r in df.select(X.money("x")).collect()]
    assert out == [Decimal("0.13"), Decimal("-0.13"), Decimal("99.99"), None]
    cents = [r[0] for r in df.select(X.to_minor_units("x")).collect()]
    assert cents == [13, -13, 9999, None]


def test_clean_words_and_title_case(spark):
    df = spark.createDataFrame([("Blue-Moon Remix (feat. Bo)",), ("Café 2",)], "t string")
    out = [r[0] for r in df.select(X.clean_words("t", ["Remix", "feat"])).collect()]
    assert out == [["Bluemoon", "Bo"], ["Caf"]]


def test_word_frequencies_fold_plurals(spark):
    df = spark.createDataFrame([("Night Nights",), ("Kiss Kis",), ("Dreams",)], "t string")
    got = {r["word"]: r["n"] for r in stats.word_frequencies(df, "t").collect()}
    assert got == {"Night": 2, "Kiss": 1, "Kis": 1, "Dreams": 1}


def test_duplicate_count_treats_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "a"), (2, "a"), (3, "b")], "k int, v string")
    r = quality.duplicate_count(df).first()
    assert (r["n_rows"], r["n_duplicates"]) == (6, 3)


def test_distinct_values_first_position(spark):
    df = spark.createDataFrame([("b", 0, "x"), ("a", 1, None), ("b", 2, "y"), ("a", 0, "x")], "s string, r int, v string")
    got = {r["v"]: (r["first_s"], r["first_r"], r["n"]) for r in quality.distinct_values(df, "v", ["s", "r"]).collect()}
    assert got == {"x": ("a", 0, 2), None: ("a", 1, 1), "y": ("b", 2, 1)}


def test_argmax_per_group_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(1, 0, 5), (1, 1, 5), (2, 2, 1), (2, 3, None)], "g int, id int, v int")
    got = {r["g"]: r["id"] for r in windows.argmax_per_group(df, "g", "v", "id", ["id"]).collect()}
    assert got == {1: 0, 2: 2}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=40), st.integers(1, 7))
def test_running_total_matches_pandas(spark, values, block):
    pdf = pd.DataFrame({"s": ["a"] * len(values), "p": range(len(values)), "v": values})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "s string, p long, v long")
    out = windows.running_total(df, "v", ["s", "p"], "p", name="rt", block_size=block)
    got = [r["rt"] for r in out.orderBy("p").collect()]
    acc, want = 0, []
    for v in values:
        acc += v or 0
        want.append(None if v is None else acc)
    assert got == want


def test_equal_width_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 10, 10, 20, 30]] + [(None,)], "x double")
    rows = stats.equal_width_histogram(df, {"x": 3}).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 2, 2]
    assert rows[-1]["bin_end"] == 30.0
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = stats.equal_width_histogram(const, {"x": 2}).orderBy("bin").collect()
    assert [(r["bin_start"], r["bin_end"], r["n"]) for r in rows] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]


def test_correlation_matrix_handles_nulls_and_constants(spark):
    pdf = pd.DataFrame({"a": [1.0, 2.0, 3.0, 4.0, None], "b": [2.0, 4.1, 5.9, None, 1.0], "c": [7.0] * 5})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    ref = pdf.corr()
    assert got[("a", "b")] == pytest.approx(ref.loc["a", "b"])
    assert got[("b", "a")] == pytest.approx(ref.loc["a", "b"])
    assert got[("a", "a")] == 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None


def test_top_n_with_other_and_discrete_histogram(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 1, 2, 2, 3, 4, 6]], "k int")
    shares = {r["label"]: r["n"] for r in stats.top_n_with_other(df, "k", 2).collect()}
    assert shares == {"1": 3, "2": 2, "other": 3}
    hist = [(r["k"], r["n"]) for r in tables.histogram_discrete(df, "k").orderBy("k").collect()]
    assert hist == [(1, 3), (2, 2), (3, 1), (4, 1), (5, 0), (6, 1)]


def test_table_helpers(spark):
    df = spark.createDataFrame(
        [(1, "x", dt.datetime(2021, 7, 3)), (2, None, dt.datetime(2021, 8, 1)), (3, "y", dt.datetime(2021, 6, 30))],
        "id int, s string, t timestamp_ntz",
    )
    assert [r["id"] for r in tables.exclude_value(df, "s", "x").orderBy("id").collect()] == [2, 3]
    assert [r["id"] for r in tables.filter_period(df, "t", 2021, 7).collect()] == [1]
    assert tables.peak_row(df, "id", "t").first()["id"] == 3
    assert [r["id"] for r in tables.slice_rows(df, "id", 1, 3).collect()] == [2, 3]
    assert [r["id"] for r in tables.slice_rows(df, "id", -1).collect()] == [3]
    blanked = tables.null_out_where(df, F.col("id") == 1, ["s"]).orderBy("id").collect()
    assert blanked[0]["s"] is None and blanked[2]["s"] == "y"
    days = df.select(tables.time_since(F.col("t"), dt.datetime(2021, 7, 1), whole_days=True)).collect()
    assert sorted(r[0] for r in days) == [-1, 2, 31]


def test_quantiles_and_histogram_edges_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]] + [(None,)], "x double")
    q = tables.quantiles(df, "x", [0.5, 0.25]).first()
    assert (q["q50"], q["q25"]) == (3.0, 2.0)
    approx = tables.quantiles(df, "x", [0.5], exact=False).first()
    assert approx["q50"] == 3.0
    bins = [(r["bin_start"], r["n"]) for r in stats.histogram_edges(df, "x", 0, 10, 5).orderBy("bin_start").collect()]
    assert bins == [(0.0, 4), (5.0, 1)]


def test_option_switches(spark):
    from tallyframe.plans import loans, sales
    from tests.test_loans import _worked_example
    from tests.test_sales import _sheet

    orders, plan, pays = _worked_example(spark)
    overdue = loans.overdue_instalments(orders, plan, pays)
    assert sorted(loans.consecutive_overdue(overdue, longest=True).collect()) == sorted(loans.longest_overdue_run(overdue).collect())
    deals = sales.clean_deals(_sheet(spark))
    assert sorted(sales.bonus_carryover(deals, full_rules=True).collect()) == sorted(sales.bonus_carryover_full_rules(deals).collect())
    received = {r["document"]: r["n"] for r in sales.document_counts(deals, 2021, 5, received_in=(2021, 6)).collect()}
    assert received == {"оригинал": 1}
