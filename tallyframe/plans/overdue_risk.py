"""A forecast of overdue instalments, a week before they fall due.

:func:`known_facts` describes every instalment by what was known a week earlier, a logistic
regression learns from past instalments which of them ended overdue, and :func:`risks` gives
the chance for those to come.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.scalars import MONEY
from tallyframe.operators.joins import cumulative_asof_join
from tallyframe.plans.loans import SNAPSHOT, distinct_payments, instalments, load_loans, overdue_instalments
from tallyframe.session import new_output_path, shared_dir
from tallyframe.sources.tables import write_table

# Instalments due before this day are learned from, later ones are forecast.
LEARNED_BEFORE = dt.datetime(2022, 11, 1)

FACTS = ("last_overdue", "share_overdue", "is_new", "is_behind", "is_covered", "behind_by", "still_to_pay")

log = logging.getLogger(__name__)


def known_facts(orders: DataFrame, plan: DataFrame, payments: DataFrame, days_ahead: int = 7, as_of: dt.datetime = SNAPSHOT) -> DataFrame:
    """Instalments due up to ``as_of`` with ``is_overdue`` and the facts known ``days_ahead``
    days before: ``order_id, plan_at, is_overdue`` and the columns of ``FACTS``.

    The schedule is known in advance. Payments, and the outcome of earlier instalments, count
    only from days that ended by then, so nothing that happens later changes a fact:

    * ``last_overdue``, ``share_overdue``: outcome of the latest earlier instalment, and the
      share of all that were overdue; one half where there is none, marked by ``is_new``;
    * ``is_behind``, ``behind_by``: whether what was paid falls short of what was due by then,
      and by which part of the new total;
    * ``is_covered``, ``still_to_pay``: whether it covers the new instalment already, and the
      part that is missing.

    Instalments due after their loan was closed are left out.
    """
    overdue = overdue_instalments(orders, plan, payments, include_unpaid=True, as_of=as_of)
    due = instalments(plan).where(F.col("plan_at") <= F.lit(as_of))
    # The last day that has ended when the forecast is made.
    known_at = F.col("plan_at") - F.make_dt_interval(F.lit(days_ahead + 1))
    paid = cumulative_asof_join(
        due.withColumn("_known_at", known_at), distinct_payments(payments), "order_id", "_known_at", "paid_at", "paid_sum", "_paid", keep_unmatched=True
    )
    outcomes = (
        paid.join(overdue.select("order_id", "plan_at", F.lit(True).alias("_short")), ["order_id", "plan_at"], "left")
        .withColumn("is_overdue", F.coalesce("_short", F.lit(False)))
        .withColumn("_day", F.unix_date(F.to_date("plan_at")))
    )
    per_loan = Window.partitionBy("order_id").orderBy("_day")
    ended = per_loan.rangeBetween(Window.unboundedPreceding, -days_ahead - 1)
    fallen_due = per_loan.rangeBetween(Window.unboundedPreceding, -days_ahead)
    label = F.col("is_overdue").cast("double")
    seen = outcomes.withColumns(
        {
            # Of several instalments on one day, one that was overdue counts.
            "_last": F.max(F.struct("_day", label.alias("overdue"))).over(ended)["overdue"],
            "_share": F.avg(label).over(ended),
            "_due": F.coalesce(F.max("plan_sum_total").over(fallen_due), F.lit(0).cast(MONEY)),
        }
    )
    total = F.greatest(F.col("plan_sum_total").cast("double"), F.lit(0.01))

    def part(amount: Column) -> Column:
        return F.coalesce(F.least(F.greatest(amount.cast("double") / total, F.lit(-1.0)), F.lit(1.0)), F.lit(0.0))

    behind, missing = F.col("_due") - F.col("_paid"), F.col("plan_sum_total") - F.col("_paid")
    facts = {
        "last_overdue": F.coalesce("_last", F.lit(0.5)),
        "share_overdue": F.coalesce("_share", F.lit(0.5)),
        "is_new": F.col("_last").isNull().cast("double"),
        "is_behind": (behind > F.lit(0.01).cast(MONEY)).cast("double"),
        "is_covered": F.coalesce((missing <= F.lit(0.01).cast(MONEY)).cast("double"), F.lit(0.0)),
        "behind_by": part(behind),
        "still_to_pay": part(missing),
    }
    return (
        seen.join(orders.select("order_id", "closed_at"), "order_id", "left")
        .where(F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("plan_at")))
        .select("order_id", "plan_at", "is_overdue", *[facts[name].alias(name) for name in FACTS])
    )


def learn(facts: DataFrame) -> PipelineModel | None:
    """A model of ``is_overdue`` from the columns of ``FACTS``; None without any rows."""
    if facts.isEmpty():
        return None
    steps = [VectorAssembler(inputCols=list(FACTS), outputCol="facts"), LogisticRegression(featuresCol="facts", labelCol="label", regParam=1e-4)]
    return Pipeline(stages=steps).fit(facts.withColumn("label", F.col("is_overdue").cast("double")))


def risks(model: PipelineModel | None, facts: DataFrame) -> DataFrame:
    """The chance of each instalment to end overdue: ``order_id, plan_at, risk, is_overdue``.

    Without a model every risk is one half.
    """
    if model is None:
        return facts.select("order_id", "plan_at", F.lit(0.5).alias("risk"), "is_overdue")
    return model.transform(facts).select("order_id", "plan_at", vector_to_array("probability")[1].alias("risk"), "is_overdue")


def area_under_roc(scored: DataFrame) -> float | None:
    """How well ``risk`` ranks overdue instalments before others; ties count half. None if
    all outcomes are alike."""
    if scored.select("is_overdue").distinct().count() < 2:
        return None
    judge = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label", numBins=0)
    return judge.evaluate(scored.withColumn("label", F.col("is_overdue").cast("double")))


# ---------------------------------------------------------------- jobs over a folder


def overdue_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learns from past instalments which coming ones will be overdue.

    Saves the model, and the area under its ROC curve as a table beside it.
    """
    t = load_loans(spark, folder)
    shared_dir(spark)
    facts = known_facts(t["loan_orders"], t["loan_plan"], t["loan_payments"]).checkpoint()
    is_past = F.col("plan_at") < F.lit(LEARNED_BEFORE)
    model = learn(facts.where(is_past))
    out = new_output_path(spark, "overdue_risk")
    if model is not None:
        model.save(f"{out}/model")
    scored = write_table(risks(model, facts.where(~is_past)), f"{out}/risks")
    quality = area_under_roc(scored)
    write_table(spark.createDataFrame([(quality,)], "area_under_roc double"), f"{out}/quality")
    log.info("Area under the ROC curve of %s: %s", out, quality)
    return scored
