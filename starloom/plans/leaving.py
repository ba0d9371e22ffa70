"""Listeners at risk of leaving: who will probably downgrade or cancel in the next four weeks.

A logistic regression learns from earlier dates.  For each of them it sees what every user did in the four weeks before,
and whether the user left in the four weeks after.  All of that lies before the date for which it then estimates risks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_date
from starloom.plans import inputs
from starloom.session import release, stage

#: Days looked back on, and days looked ahead.
PERIOD_DAYS = 28
#: Earlier dates to learn from, a week apart.
LEARNING_DATES = 4
#: Pages by which a user leaves.
LEAVING_PAGES = ["Submit Downgrade", "Cancellation Confirmation"]
#: Pages of the app whose visits are counted one by one.
PAGES = [
    "NextSong", "Home", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert", "Help", "Logout",
    "About", "Settings", "Login", "Upgrade", "Downgrade", "Save Settings", "Submit Upgrade", "Error", "Cancel",
    *LEAVING_PAGES,
]
#: Numbers of visits, or of days, that the model tells apart.
STEPS = [1, 2, 3, 4, 5, 7, 10, 20, 50, 100, 200, 500]


def daily_activity(events: DataFrame) -> DataFrame:
    """Per user and day: visits of each page (``p0``, ``p1``, ...), whether the user left, and rows at the paid level."""
    visits = [F.count_if(F.col("page") == page).alias(f"p{i}") for i, page in enumerate(PAGES)]
    return events.where(F.col("userId") != "").groupBy(F.col("userId").alias("user_id"), epoch_ms_to_date("ts").alias("day")).agg(
        *visits,
        F.count_if(F.col("page").isin(LEAVING_PAGES)).alias("left"),
        F.count_if(F.col("level") == "paid").alias("paid"),
        F.count(F.lit(1)).alias("visits"),
    )


def _signs() -> Column:
    """What the model sees of a user: for each count, which steps it reaches."""
    counts = [*[f"p{i}" for i in range(len(PAGES))], "visits", "paid", "days", "quiet_days", "recent_visits"]
    return F.array(*[(F.col(c) >= step).cast("double") for c in counts for step in STEPS])


def users_at(daily: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per date and user active in the period before it: ``signs`` of that period, and ``has_left`` in the one after."""
    at = F.explode(F.array(*[F.lit(d) for d in dates])).alias("date")
    ahead = F.datediff("day", "date")
    before = ahead.between(-PERIOD_DAYS, -1)
    left = (F.col("left") > 0) & ahead.between(0, PERIOD_DAYS - 1)
    sums = [F.sum(F.when(before, F.col(c))).alias(c) for c in [*[f"p{i}" for i in range(len(PAGES))], "visits", "paid"]]
    periods = daily.select("*", at).groupBy("date", "user_id").agg(
        *sums,
        F.count_if(before).alias("days"),
        F.min(F.when(before, -ahead)).alias("quiet_days"),
        F.sum(F.when(before & (ahead >= -7), F.col("visits")).otherwise(0)).alias("recent_visits"),
        F.bool_or(left).alias("has_left"),
    )
    return periods.where(F.col("days") > 0).select("date", "user_id", "has_left", array_to_vector(_signs()).alias("signs"))


def _chance(weights: list[float], intercept: float) -> Column:
    """Chance of leaving by the learned weights of the signs.

    The fitted model itself stays out of the tasks: it holds its training summary and, with that, the session, which
    can't be sent to them once it has served an ``Observation``.
    """
    weighted = F.zip_with(vector_to_array("signs"), F.array(*map(F.lit, weights)), lambda sign, weight: sign * weight)
    total = F.aggregate(weighted, F.lit(0.0), lambda a, b: a + b) + F.lit(intercept)
    return 1 / (1 + F.exp(-total))


def learning_dates(first_day: dt.date, date: dt.date) -> list[dt.date]:
    """Dates whose following period ends by ``date``.  All but the latest also need a whole period of log before them."""
    dates = [date - dt.timedelta(days=PERIOD_DAYS + 7 * k) for k in range(LEARNING_DATES)]
    return [d for d in dates if d == dates[0] or (d - first_day).days >= PERIOD_DAYS]


def leaving_risks(events: DataFrame, date: dt.date | None = None) -> DataFrame:
    """Per user active in the 28 days before ``date``: whether the user leaves in the 28 days from then on, and the risk.

    By default ``date`` lies 28 days before the last day of the log.  Where the earlier dates have no leavers, or only
    leavers, everyone gets their share, counted with one more leaver and one more stayer.
    """
    daily = stage(daily_activity(events), "daily-activity")
    first_day, last_day = daily.agg(F.min("day"), F.max("day")).first()
    if first_day is None:
        return events.sparkSession.createDataFrame([], "user_id string, has_left boolean, risk double")
    date = date or last_day - dt.timedelta(days=PERIOD_DAYS)
    known = stage(users_at(daily.where(F.col("day") < F.lit(date)), learning_dates(first_day, date)), "leaving-known")
    asked = users_at(daily, [date])
    users, leavers = known.agg(F.count(F.lit(1)), F.count_if("has_left")).first()
    if 0 < leavers < users:
        # Each sign's weight is held near zero as if by one user's evidence, whatever the number of users.
        model = LogisticRegression(
            featuresCol="signs", labelCol="label", regParam=1 / users, standardization=False,
            maxIter=200, tol=1e-8,
        ).fit(known.withColumn("label", F.col("has_left").cast("double")))
        scored = asked.withColumn("risk", F.round(_chance(model.coefficients.toArray().tolist(), model.intercept), 6))
    else:
        scored = asked.withColumn("risk", F.lit((leavers + 1) / (users + 2)))
    release(known)
    return scored.select("user_id", "has_left", "risk")


def leaving_risk(spark: SparkSession, source_dir: str, date: dt.date | None = None) -> DataFrame:
    """Estimated risk of each active listener to downgrade or cancel within four weeks."""
    return leaving_risks(inputs.events(spark, source_dir), date)
