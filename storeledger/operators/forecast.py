"""Daily demand forecast per (branch, item).

Candidate forecasts are simple, robust per-pair statistics: the long-run daily mean, recent daily means, their
blend, and each of those scaled by the branch's weekday profile.  The candidate used is chosen on held-out
data: every candidate is fitted on the training days minus the last four weeks and scored (sum of squared
errors, zero-sale days included) on those four weeks; the winner is refitted on all training days.  All of it
is aggregation and a per-pair day grid -- no per-pair model objects and nothing gathered on the driver except
the handful of validation scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.session import ensure_checkpoint_dir

PAIR = ["branch_code", "item_id"]
RECENT_WINDOWS = (28, 91)


def _days(start: str, end: str) -> int:
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def _shift(day: str, days: int) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=days)).isoformat()


def daily_actuals(totals: DataFrame) -> DataFrame:
    """Sold quantity per (branch, item, day) from per-(sale, item) totals."""
    return totals.groupBy(*PAIR, "txn_date").agg(F.sum("quantity").cast("double").alias("actual"))


def _fit(actuals: DataFrame, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Per-pair statistics and per-(branch, weekday) factors over [start, end]."""
    n = _days(start, end)
    window = actuals.filter(F.col("txn_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    recent = {r: F.col("txn_date") > F.date_sub(F.lit(end).cast("date"), r) for r in RECENT_WINDOWS}
    pairs = window.groupBy(*PAIR).agg(
        (F.sum("actual") / n).alias("m_mean"),
        *[(F.sum(F.when(cond, F.col("actual")).otherwise(0.0)) / r).alias(f"m_recent{r}")
          for r, cond in recent.items()])
    # weekday profile of each branch: mean daily quantity on that weekday over the branch's mean daily quantity
    weekdays = (F.lit(start).cast("date"), F.lit(end).cast("date"))
    dow_counts = (actuals.sparkSession.range(1)
                  .select(F.explode(F.sequence(*weekdays)).alias("d"))
                  .groupBy(F.dayofweek("d").alias("dow")).agg(F.count(F.lit(1)).alias("n_dow")))
    by_dow = window.groupBy("branch_code", F.dayofweek("txn_date").alias("dow")).agg(
        F.sum("actual").alias("s_dow"))
    branch_total = window.groupBy("branch_code").agg(F.sum("actual").alias("s_all"))
    factors = (by_dow.join(F.broadcast(dow_counts), "dow").join(branch_total, "branch_code")
               .select("branch_code", "dow",
                       F.when(F.col("s_all") > 0, (F.col("s_dow") / F.col("n_dow")) / (F.col("s_all") / n))
                       .otherwise(1.0).alias("factor")))
    return pairs, factors


def _candidates() -> dict[str, Column]:
    mean, r28, r91 = F.col("m_mean"), F.col("m_recent28"), F.col("m_recent91")
    f = F.coalesce(F.col("factor"), F.lit(1.0))
    base = {"mean": mean, "recent28": r28, "recent91": r91, "blend": (mean + r91) / 2,
            "blend3": (mean + r28 + r91) / 3}
    out = dict(base)
    out.update({f"{k}_weekday": v * f for k, v in base.items()})
    return out


def _grid(pairs: DataFrame, factors: DataFrame, start: str, end: str) -> DataFrame:
    """Every pair x day of [start, end] with the pair's statistics and the day's weekday factor."""
    days = pairs.withColumn("txn_date", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    return days.withColumn("dow", F.dayofweek("txn_date")).join(factors, ["branch_code", "dow"], "left")


def choose_model(actuals: DataFrame, train_start: str, train_end: str, validation_days: int = 28) -> str:
    """Name of the candidate with the smallest squared error on the last ``validation_days`` training days,
    fitted on the days before them."""
    fit_end = _shift(train_end, -validation_days)
    pairs, factors = _fit(actuals, train_start, fit_end)
    grid = _grid(pairs, factors, _shift(fit_end, 1), train_end)
    scored = grid.join(actuals, [*PAIR, "txn_date"], "left").withColumn("actual", F.coalesce("actual", F.lit(0.0)))
    cands = _candidates()
    sse = scored.agg(*[F.sum((F.greatest(c, F.lit(0.0)) - F.col("actual")) ** 2).alias(k)
                       for k, c in cands.items()]).first()
    return min(cands, key=lambda k: (sse[k] if sse[k] is not None else float("inf"), k != "mean"))


def demand_forecast(actuals: DataFrame, train_start: str, train_end: str, horizon_start: str,
                    horizon_end: str, model: str | None = None) -> DataFrame:
    """Forecast per (branch, item) with any training sale and per day of the horizon (never negative).  Only
    rows dated within the training days are used."""
    train = actuals.filter(F.col("txn_date").between(F.lit(train_start).cast("date"),
                                                     F.lit(train_end).cast("date")))
    if model is None:
        # choosing a model reads the daily actuals twice and the final fit once more; writing them once to
        # the shared checkpoint folder keeps the sales behind them from being aggregated three times
        ensure_checkpoint_dir(train.sparkSession)
        train = train.checkpoint()
        model = choose_model(train, train_start, train_end)
    pairs, factors = _fit(train, train_start, train_end)
    grid = _grid(pairs, factors, horizon_start, horizon_end)
    forecast = F.greatest(F.coalesce(_candidates()[model], F.lit(0.0)), F.lit(0.0))
    return grid.select(*PAIR, "txn_date", forecast.cast("double").alias("forecast"))
