"""Which subscribers are likely to cancel soon, learned from those who did.

A customer is described on a day by their current plan, the time since they took it and the
number of their events so far. Many customers share such a description, so the model is
trained on distinct descriptions with counts. Each training step is one aggregation, which
leaves a row of sums for each plan.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import epoch_day
from bizlens.plans.subscriptions import AS_OF, CHURN, SubsTables, known_events

HORIZON_DAYS = 30
STEPS = 100


def _customers(t: SubsTables, as_of: dt.date, horizon: int) -> DataFrame:
    """Each customer's state before the horizon and now: ``then`` and ``now`` (plan_id, years,
    events; NULL before the first event), and whether they cancelled in between."""
    day, past = F.col("start_date"), as_of - dt.timedelta(horizon)
    packed = epoch_day(day) * F.lit(1 << 32) + F.col("plan_id")

    def latest(date: dt.date) -> Column:
        return F.max(F.when(day <= F.lit(date), packed))

    def state(last: str, events: str, date: dt.date) -> Column:
        taken = F.shiftright(last, 32)
        return F.when(F.col(last).isNotNull(), F.struct(
            (F.col(last) - taken * F.lit(1 << 32)).cast("int").alias("plan_id"),
            ((epoch_day(F.lit(date)) - taken) / F.lit(365.0)).alias("years"), F.col(events).cast("double").alias("events")))

    events = known_events(t).select("customer_id", "plan_id", "start_date").where(day <= F.lit(as_of)).distinct()
    sums = events.groupBy("customer_id").agg(
        latest(past).alias("last_then"), F.count_if(day <= F.lit(past)).alias("events_then"),
        latest(as_of).alias("last_now"), F.count(F.lit(1)).alias("events_now"),
        F.max((F.col("plan_id") == CHURN) & (day > F.lit(past))).alias("cancelled"))
    return sums.select("customer_id", "cancelled", state("last_then", "events_then", past).alias("then"),
                       state("last_now", "events_now", as_of).alias("now"))


def _margin(weights: dict[int, float], slopes: np.ndarray) -> Column:
    """The model's log odds; a plan without examples has no weight."""
    own = F.lit(0.0)
    if weights:
        pairs = [F.lit(x) for plan, w in weights.items() for x in (plan, float(w))]
        own = F.coalesce(F.element_at(F.create_map(*pairs), F.col("plan_id")), own)
    return own + F.col("years") * float(slopes[0]) + F.col("events") * float(slopes[1])


def _derivatives(examples: DataFrame, plans: list[int], w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The training loss at ``w`` with its gradient and second derivatives."""
    z = _margin(dict(zip(plans, w)), w[-2:])
    p = F.lit(1.0) / (1 + F.exp(-z))
    error, curve = F.col("n") * p - F.col("cancelled"), F.col("n") * p * (1 - p)
    log_loss = F.col("n") * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))) - F.col("cancelled") * z
    x, y = F.col("years"), F.col("events")
    rows = examples.groupBy("plan_id").agg(*[F.sum(c) for c in (
        log_loss, error, error * x, error * y, curve, curve * x, curve * y, curve * x * x, curve * x * y, curve * y * y)]).collect()
    loss, gradient, second = w @ w / 2, w.copy(), np.eye(len(w))
    for plan, value, e, ex, ey, c, cx, cy, cxx, cxy, cyy in rows:  # one row for each plan
        i = plans.index(plan)
        loss += value
        gradient[[i, -2, -1]] += e, ex, ey
        second[np.ix_([i, -2, -1], [i, -2, -1])] += [[c, cx, cy], [cx, cxx, cxy], [cy, cxy, cyy]]
    return loss, gradient, second


def fit(examples: DataFrame) -> tuple[dict[int, float], np.ndarray]:
    """Logistic regression without an intercept: a weight for each plan, and those of years and
    events. They minimise the summed log loss plus half the sum of squared weights, found by
    Newton steps that are halved until the loss falls. Without examples all weights are zero.

    ``examples``: plan_id, years, events, n (customers) and cancelled (how many of them)."""
    plans = sorted(r.plan_id for r in examples.select("plan_id").distinct().collect())
    w = np.zeros(len(plans) + 2)
    loss, gradient, second = _derivatives(examples, plans, w)
    for _ in range(STEPS):
        step = np.linalg.solve(second, gradient)
        if np.abs(step).max() < 1e-10:
            break
        while np.abs(step).max() >= 1e-10:
            tried = _derivatives(examples, plans, w - step)
            if tried[0] <= loss * (1 + 1e-12):
                break
            step /= 2
        else:
            break
        w, (loss, gradient, second) = w - step, tried
    return dict(zip(plans, w)), w[-2:]


def churn_risk(t: SubsTables, as_of: dt.date = AS_OF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The chance that each customer who is active on ``as_of`` cancels within ``horizon`` days,
    judged by what customers in the same state did in the ``horizon`` days before. Events of
    unknown plans and events after ``as_of`` are ignored; repeated events count once."""
    customers = _customers(t, as_of, horizon)
    examples = customers.where(F.col("then.plan_id") != CHURN).groupBy("then.plan_id", "then.years", "then.events").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("cancelled").alias("cancelled")).persist()
    try:
        weights, slopes = fit(examples)
    finally:
        examples.unpersist()
    active = customers.where(F.col("now.plan_id") != CHURN).select("customer_id", "now.*")
    return active.select("customer_id", "plan_id", (1 / (1 + F.exp(-_margin(weights, slopes)))).alias("churn_probability"))


def subs_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_risk(SubsTables.load(spark, tables_dir))
