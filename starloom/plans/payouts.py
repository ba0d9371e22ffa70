"""Artist payouts in which each listener's fee goes only to the artists that this listener played."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_date
from starloom.plans import inputs
from starloom.sources.logs import plays


def payout_shares(events: DataFrame) -> DataFrame:
    """Per month and artist: plays, listeners, and the fees of paying listeners that go to the artist.

    A listener pays one fee for each month with plays, split by the number of plays of each artist.  Plays are counted
    per listener and artist before anything else, so a much played artist is no large group.
    """
    paid = plays(events).where((F.col("level") == "paid") & (F.col("userId") != "") & F.col("artist").isNotNull())
    month = F.trunc(epoch_ms_to_date("ts"), "month").alias("month")
    counts = (
        paid.distinct()
        .groupBy(month, "userId", F.lower("artist").alias("artist"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    payer = Window.partitionBy("month", "userId")
    parts = counts.withColumns(
        {
            "fee": F.col("plays") / F.sum("plays").over(payer),
            # Marks one row of each paying listener, so that the payers of a month can be added up.
            "payer": (F.col("artist") == F.min("artist").over(payer)).cast("int"),
        }
    )
    per_artist = parts.groupBy("month", "artist").agg(
        F.sum("plays").alias("plays"),
        F.count(F.lit(1)).alias("listeners"),
        F.sum("fee").alias("fees"),
        F.sum("payer").alias("payers"),
    )
    payers = F.sum("payers").over(Window.partitionBy("month"))
    return per_artist.select("month", "artist", "plays", "listeners", "fees", (F.col("fees") / payers).alias("fee_share"))


def artist_payout_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of the paying listeners' fees that each artist receives."""
    return payout_shares(inputs.events(spark, source_dir))


# -- reference SQL (DuckDB, over the raw tables) used to test this job ---------

ARTIST_PAYOUT_SHARES_SQL = """
WITH p AS (
    SELECT DISTINCT * FROM listen_events
    WHERE page = 'NextSong' AND level = 'paid' AND userId <> '' AND artist IS NOT NULL
),
counts AS (
    SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, userId, lower(artist) AS artist,
           count(*) AS plays
    FROM p GROUP BY ALL
),
users AS (SELECT month, userId, sum(plays) AS all_plays FROM counts GROUP BY ALL),
payers AS (SELECT month, count(*) AS payers FROM users GROUP BY month)
SELECT month, artist, CAST(sum(plays) AS BIGINT) AS plays, count(*) AS listeners, sum(plays / all_plays) AS fees,
       sum(plays / all_plays) / any_value(payers) AS fee_share
FROM counts JOIN users USING (month, userId) JOIN payers USING (month) GROUP BY month, artist
"""
