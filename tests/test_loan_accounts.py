"""Settlement, vintages and overdue forecasts against plain versions on small made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.joins import first_day_reached
from tallyframe.plans import loans, overdue_risk

DAY = dt.datetime(2022, 11, 1)


def book(spark, orders, plan, payments):
    """The three loan tables; times are days from 1 November 2022, None where there is none."""

    def at(days):
        return None if days is None else DAY + dt.timedelta(days=days)

    return (
        spark.createDataFrame([(o, at(put), at(put), at(closed), 100.0) for o, put, closed in orders], loans.RAW_SCHEMAS["loan_orders"]),
        spark.createDataFrame([(o, at(due), total) for o, due, total in plan], loans.RAW_SCHEMAS["loan_plan"]),
        spark.createDataFrame([(o, at(paid), amount) for o, paid, amount in payments], loans.RAW_SCHEMAS["loan_payments"]),
    )


def test_first_day_reached_matches_a_plain_search(spark):
    pick = random.Random(4)
    events = [(pick.choice("ab"), DAY + dt.timedelta(hours=pick.randrange(700)), pick.randrange(-30, 60)) for _ in range(80)]
    targets = [(key, goal) for key in "abc" for goal in (None, -50, *range(-10, 900, 35))]
    got = first_day_reached(
        spark.createDataFrame(targets, "k string, goal int"), spark.createDataFrame(events, "k string, at timestamp_ntz, v int"), "k", "goal", "at", "v"
    ).collect()
    assert len(got) == len(targets)
    for row in got:
        days = sorted({at.date() for key, at, _ in events if key == row.k})
        sums = {d: sum(v for key, at, v in events if key == row.k and at.date() <= d) for d in days}
        assert row.reached_on == next((d for d in days if row.goal is not None and sums[d] >= row.goal), None), row


def test_settlement_by_money_and_by_closing(spark):
    tables = book(
        spark,
        [(1, -90, 20.5), (2, -90, None), (3, -90, 60)],
        [(1, 0, 10.0), (1, 10, 20.0), (1, 30, 30.0), (2, 0, 10.0), (2, 0, 5.0), (2, 9, 20.0), (3, 0, 5.0), (4, 0, 5.0)],
        # The payment of 4 is listed twice, and the one after the snapshot doesn't count.
        [(1, -3.5, 4.0), (1, -3.5, 4.0), (1, 2.25, 5.99), (1, 12, 10.0), (2, 3, 30.0), (2, 4, None), (3, 50, 5.0), (4, 37.9, 5.0)],
    )
    got = {(r.order_id, (r.plan_at - DAY).days): (r.plan_sum_total, r.settled_on and (r.settled_on - DAY.date()).days, r.days_late) for r in loans.instalment_settlement(*tables).collect()}
    assert got == {
        (1, 0): (Decimal(10), 2, 2), (1, 10): (Decimal(20), 12, 2), (1, 30): (Decimal(30), 20, -10),
        (2, 0): (Decimal(10), 3, 3), (2, 9): (Decimal(20), 3, -6), (3, 0): (Decimal(5), None, None), (4, 0): (Decimal(5), 37, 37),
    }


def test_vintages_have_every_age(spark):
    orders, plan, payments = book(
        spark,
        [(1, -60, None), (2, -50, None), (3, -40, None), (4, 5, None), (5, 70, None)],
        [(1, -30, 10.0), (1, 0, 20.0), (2, 1, 10.0), (3, 1, 10.0), (4, 3, 10.0), (4, -40, 10.0), (9, 0, 10.0)],
        [(3, 0, 10.0)],
    )
    overdue = loans.overdue_instalments(orders, plan, payments, include_unpaid=True, as_of=loans.SNAPSHOT)
    got = [(str(r.vintage)[:7], r.age, r.n_loans, r.n_overdue, r.share_overdue) for r in loans.vintage_curves(overdue, orders).orderBy("vintage", "age").collect()]
    assert got == [
        ("2022-09", 0, 3, 0, 0.0), ("2022-09", 1, 3, 1, 1 / 3), ("2022-09", 2, 3, 2, 2 / 3), ("2022-09", 3, 3, 2, 2 / 3),
        ("2022-11", 0, 1, 1, 1.0), ("2022-11", 1, 1, 1, 1.0),
    ]


def test_facts_are_those_of_a_week_before(spark):
    orders = [(1, -90, None), (2, -90, 25), (3, -90, -20)]
    plan = [(1, 0, 10.0), (1, 8, 20.0), (1, 15, 40.0), (2, 0, 10.0), (2, 30, 20.0), (3, 0, 5.0)]
    early = [(1, 6.9, 10.0), (2, -1, 20.0)]
    facts = overdue_risk.known_facts(*book(spark, orders, plan, early))
    got = {(r.order_id, (r.plan_at - DAY).days): (r.is_overdue, *r[3:]) for r in facts.collect()}
    assert overdue_risk.FACTS == tuple(facts.columns[3:])
    assert got == {
        (1, 0): (True, 0.5, 0.5, 1, 0, 0, 0, 1),
        (1, 8): (True, 1, 1, 0, 1, 0, 0.5, 1),
        # The instalment of day 8 has fallen due a week before, but its day had not ended.
        (1, 15): (True, 1, 1, 0, 1, 0, 0.25, 0.75),
        (2, 0): (False, 0.5, 0.5, 1, 0, 0, 0, 1),
    }
    # Of each instalment, only the outcome depends on what happens in its last week.
    later = overdue_risk.known_facts(*book(spark, [(1, -90, 15), *orders[1:]], plan, early + [(1, 8.0, 30.0)]))
    changed = {(r.order_id, (r.plan_at - DAY).days): (r.is_overdue, *r[3:]) for r in later.collect()}
    assert [k for k in got if got[k][1:] != changed[k][1:]] == [] and not changed[1, 15][0]


def test_risk_beats_the_last_outcome(spark, sf001):
    scored = overdue_risk.overdue_risk_job(spark, sf001)
    facts = overdue_risk.known_facts(*loans.load_loans(spark, sf001).values()).where(F.col("plan_at") >= F.lit(overdue_risk.LEARNED_BEFORE))
    plain = facts.select("is_overdue", F.col("last_overdue").alias("risk"))
    assert scored.count() == plain.count() and scored.where("risk between 0 and 1").count() == plain.count()
    assert overdue_risk.area_under_roc(scored) > overdue_risk.area_under_roc(plain)


@pytest.mark.parametrize("plan", [[], [(1, 3, 5.0)], [(1, -60, 5.0)], [(1, -60, 5.0), (1, 3, 9.0)]])
def test_outcomes_that_are_all_alike(spark, plan):
    facts = overdue_risk.known_facts(*book(spark, [(1, -90, None)], plan, [])).checkpoint()
    past = facts.where(F.col("plan_at") < F.lit(DAY))
    scored = overdue_risk.risks(overdue_risk.learn(past), facts)
    assert [0 <= r.risk <= 1 for r in scored.collect()] == [True] * len(plan)
    assert overdue_risk.area_under_roc(scored) is None
