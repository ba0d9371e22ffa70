"""Presence and overstays of visitors, from arrival, departure and admission dates.

Dates of the arrivals table are whole days since 1960-01-01; the date until which a visitor was
admitted is text of the form MMDDYYYY.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.immigration import _CODE_LOOKUPS, arrivals, lookup_tables

DAY_ZERO = "1960-01-01"


def admitted_until(text: Column) -> Column:
    """Days since 1960-01-01 of an MMDDYYYY text; NULL when it is no such calendar date."""
    date = F.when((F.length(text) == 8) & text.rlike("^[0-9]{8}"), F.try_to_date(text, "MMddyyyy"))
    return F.datediff(date, F.lit(DAY_ZERO).cast("date"))


def overstays(fact: DataFrame) -> DataFrame:
    """Per citizenship code: stays with both dates known, and those that outlasted the admission.

    One partial aggregation, so a dominant country is one row per task.
    """
    until, left = admitted_until(F.col("dtaddto")), F.floor("depdate").cast("int")
    days = fact.select("i94cit", until.alias("until"), (left - until).alias("over"), "depdate")
    late = F.col("over") > 0
    return days.groupBy("i94cit").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("over").alias("known_stays"),
        F.count_if(late).alias("overstays"),
        F.try_divide(F.count_if(late).cast("double"), F.count("over").cast("double")).alias("overstay_share"),
        F.max(F.when(late, F.col("over"))).alias("longest_overstay_days"),
        F.count_if(F.col("until").isNotNull() & F.col("depdate").isNull()).alias("no_departure"),
    )


def overstays_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors who left after the date until which they were admitted, per citizenship country."""
    counts = overstays(arrivals(spark, source_dir))
    countries = lookup_tables(spark, source_dir)["i94cit_res"]
    return counts.join(countries, counts.i94cit == countries.code, "left").select(
        "i94cit", "country", "arrivals", "known_stays", "overstays", "overstay_share", "longest_overstay_days", "no_departure"
    )


def presence(fact: DataFrame) -> DataFrame:
    """Visitors present per state and day, the days of arrival and departure included.

    Arrivals and departures are first counted per state and day.  The running sums then see one row
    per state and day, whatever the number of visitors, and days between two such rows are filled in.
    """
    stays = fact.where(F.col("depdate") >= F.col("arrdate"))
    moves = F.array(
        F.struct(F.col("arrdate").cast("int").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(F.col("depdate").cast("int").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("went")),
    )
    daily = (
        stays.select("i94addr", F.explode(moves).alias("move"))
        .groupBy("i94addr", "move.day")
        .agg(F.sum("move.came").alias("arrived"), F.sum("move.went").alias("departed"))
    )
    in_order = Window.partitionBy("i94addr").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        "*",
        F.sum("arrived").over(so_far).alias("came"),
        F.sum("departed").over(so_far).alias("went"),
        F.lead("day").over(in_order).alias("next_day"),
    )
    # Who stays on after this day is present until the next day with a move.
    last = F.when(F.col("came") > F.col("went"), F.col("next_day") - 1).otherwise(F.col("day"))
    days = running.withColumn("each", F.explode(F.sequence("day", last)))
    moving = F.col("each") == F.col("day")
    return days.select(
        "i94addr",
        F.date_add(F.lit(DAY_ZERO).cast("date"), F.col("each")).alias("day"),
        F.when(moving, F.col("arrived")).otherwise(0).alias("arrived"),
        F.when(moving, F.col("departed")).otherwise(0).alias("departed"),
        (F.col("came") - F.col("went") + F.when(moving, F.col("departed")).otherwise(0)).alias("present"),
    )


def visitors_present_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors present in each state on each day."""
    return presence(arrivals(spark, source_dir))


# -- reference SQL (DuckDB, over the raw tables) used to test these jobs ------

OVERSTAYS_BY_COUNTRY_SQL = f"""
WITH {_CODE_LOOKUPS},
days AS (
    SELECT i94cit, depdate, depdate - until AS over, until FROM (
        SELECT i94cit, depdate,
               CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
                    THEN date_diff('day', DATE '1960-01-01', CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE)) END AS until
        FROM arrivals)
),
counts AS (
    SELECT i94cit, count(*) AS arrivals, count(over) AS known_stays, count(*) FILTER (WHERE over > 0) AS overstays,
           CAST(max(over) FILTER (WHERE over > 0) AS INTEGER) AS longest_overstay_days,
           count(*) FILTER (WHERE until IS NOT NULL AND depdate IS NULL) AS no_departure
    FROM days GROUP BY i94cit
)
SELECT i94cit, n.label AS country, arrivals, known_stays, overstays,
       CASE WHEN known_stays > 0 THEN overstays / known_stays END AS overstay_share, longest_overstay_days, no_departure
FROM counts LEFT JOIN num_labels n ON n.table_name = 'i94cit_res' AND n.code = i94cit
"""

VISITORS_PRESENT_DAILY_SQL = """
WITH present AS (
    SELECT i94addr, arrdate, depdate, unnest(range(CAST(arrdate AS BIGINT), CAST(depdate AS BIGINT) + 1)) AS day
    FROM arrivals WHERE depdate >= arrdate
)
SELECT i94addr, DATE '1960-01-01' + CAST(day AS INTEGER) AS day, count(*) FILTER (WHERE arrdate = day) AS arrived,
       count(*) FILTER (WHERE depdate = day) AS departed, count(*) AS present
FROM present GROUP BY i94addr, day
"""
