"""Inputs that are large enough to be sampled by a sort, and values at the edges of a rule."""

import datetime as dt

from pyspark.sql import functions as F

from tallyframe.functions.scalars import parse_digits, parse_month_label, parse_timestamp, split_list
from tallyframe.operators.stats import kde, word_collocations
from tallyframe.operators.windows import max_before, running_total
from tallyframe.plans.loans import payment_arrival_order
from tallyframe.sources.files import with_row_number


def test_positions_are_dense_beyond_the_sort_sample(spark):
    n = 400_000
    rows = spark.range(n).select(F.col("id").alias("key"), F.repeat(F.lit("x"), 20).alias("other")).orderBy(F.xxhash64("key"))
    numbered = with_row_number(rows, "pos", order_by="key")
    assert numbered.where("pos <> key").count() == 0 and numbered.select("pos").distinct().count() == n


def test_running_total_over_many_small_groups(spark):
    rows = spark.range(120_000).select(F.format_string("%06d", F.floor(F.col("id") / 2)).alias("book"), (F.col("id") % 2).alias("row"), F.col("id"), F.lit(1).alias("one"))
    totals = running_total(rows, "one", ["book", "row"], "row", "total")
    assert totals.where("total <> id + 1").count() == 0


def test_max_before_with_several_levels_of_blocks(spark):
    rows = spark.range(60).select(F.col("id").alias("pos"), ((F.col("id") * 37) % 60).alias("v"))
    values = [(i * 37) % 60 for i in range(60)]
    got = {r.pos: r.seen for r in max_before(rows, "v", "pos", "seen", block_size=3).collect()}
    assert got == {i: max(values[:i], default=None) for i in range(60)}


def test_arrival_order_goes_by_file_and_row(spark):
    start = dt.datetime(2022, 1, 1)
    rows = [(start + dt.timedelta(hours=100 * f + r), f, r) for f in (2, 0, 1) for r in range(5 * (f + 1))]
    payments = spark.createDataFrame(rows, "paid_at timestamp_ntz, file int, row int")
    assert payment_arrival_order(payments, ["file", "row"]).collect()[0][:2] == (30, 0)


def test_text_with_a_final_line_break_is_not_a_number_or_date(spark):
    rows = spark.createDataFrame([("12\n", "2021-05-01 10:00:00\n", "Май 2021\n"), ("12", "2021-05-01 10:00:00", "Май 2021")], "a string, b string, c string")
    got = rows.select(parse_digits("a"), parse_timestamp("b"), parse_month_label("c")).collect()
    assert tuple(got[0]) == (None, None, None) and None not in tuple(got[1])


def test_separators_are_taken_literally(spark):
    assert spark.createDataFrame([("ab| c.d",)], "a string").select(split_list("a", "|"), split_list("a", ".")).first() == (["ab", "c.d"], ["ab| c", "d"])


def test_collocations_of_a_single_word(spark):
    assert word_collocations(spark.createDataFrame([("lala lala lala",)], "title string"), "title").count() == 0


def test_density_of_a_constant_column_is_null(spark):
    got = kde(spark.createDataFrame([(5,), (5,), (5,)], "speed int"), ["speed"]).collect()
    assert got and all(r.density is None for r in got)
