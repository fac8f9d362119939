"""What leads visitors to a purchase: credit for channels, their worth, and the time to a return purchase.

A visit is a distinct (fullVisitorId, visitId), however many rows it was exported in. A visitor's
visits are numbered by `row_numbers` and summed in blocks, so a visitor who holds a large share of
the table is spread over many tasks. Rows without a visitor or visit id are no visits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.functions.columns import is_first_visit, is_return_purchase, micros_to_units, valid_day
from visitlens.operators.ranking import row_numbers
from visitlens.session import checkpoint
from visitlens.sources.tables import read_sessions

BLOCK_VISITS = 4096
START, BOUGHT, LOST = "start", "bought", "lost"

VISITS_CTE_SQL = """visits AS (
    SELECT fullVisitorId, visitId, max(totals.transactionRevenue) AS revenue, min(visitStartTime) AS started,
           first(channelGrouping ORDER BY visitStartTime, channelGrouping) AS channel
    FROM web_sessions GROUP BY fullVisitorId, visitId)"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH {VISITS_CTE_SQL},
path AS (SELECT *, row_number() OVER own AS place, first_value(channel) OVER own AS first_channel
         FROM visits WINDOW own AS (PARTITION BY fullVisitorId ORDER BY started, visitId)),
credit AS (
    SELECT first_channel AS channel, revenue AS first_touch, 0 AS last_touch, 0.0::DOUBLE AS linear FROM path WHERE revenue IS NOT NULL
    UNION ALL SELECT channel, 0, coalesce(revenue, 0), 0 FROM path
    UNION ALL SELECT v.channel, 0, 0, p.revenue::DOUBLE / p.place
    FROM path p JOIN path v ON v.fullVisitorId = p.fullVisitorId AND v.place <= p.place WHERE p.revenue IS NOT NULL)
SELECT channel AS channelGrouping, sum(first_touch)::DOUBLE / 1000000 AS first_touch_revenue,
       sum(last_touch)::DOUBLE / 1000000 AS last_touch_revenue, sum(linear) / 1000000 AS linear_revenue
FROM credit GROUP BY 1
"""


def visits_of(sessions: DataFrame) -> DataFrame:
    """One row per visit: fullVisitorId, visitId, started, channel, revenue (NULL unless it bought) and its first valid `day`."""
    first = F.min(F.struct("visitStartTime", "channelGrouping"))
    return (sessions.where("fullVisitorId is not null and visitId is not null").groupBy("fullVisitorId", "visitId")
            .agg(first.alias("first"), F.max("totals.transactionRevenue").alias("revenue"), F.min(valid_day()).alias("day"))
            .select("fullVisitorId", "visitId", F.col("first.visitStartTime").alias("started"),
                    F.col("first.channelGrouping").alias("channel"), "revenue", "day"))


def in_order(visits: DataFrame) -> DataFrame:
    """Visits with `place`, 1 for a visitor's first."""
    return row_numbers(visits, ["fullVisitorId"], [F.col("started"), F.col("visitId")], "place", checkpointed=True)


def shared_credit(placed: DataFrame) -> DataFrame:
    """Visits with `credit`: the sum of revenue / place over the visitor's purchases from this visit on."""
    shares = placed.withColumns({"share": F.coalesce(F.col("revenue").cast("double") / F.col("place"), F.lit(0.0)),
                                 "block": (F.col("place") / BLOCK_VISITS).cast("long")})
    onward = Window.partitionBy("fullVisitorId", "block").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("fullVisitorId").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = shares.groupBy("fullVisitorId", "block").agg(F.sum("share").alias("whole")).select(
        "fullVisitorId", "block", F.coalesce(F.sum("whole").over(later), F.lit(0.0)).alias("later"))
    return (shares.withColumn("onward", F.sum("share").over(onward)).join(blocks, ["fullVisitorId", "block"])
            .withColumn("credit", F.col("onward") + F.col("later")))


def channel_attribution_of(sessions: DataFrame) -> DataFrame:
    visits = checkpoint(visits_of(sessions))
    zero = F.lit(0).cast("long")
    whole = visits.groupBy("fullVisitorId").agg(
        F.min(F.struct("started", "visitId", "channel"))["channel"].alias("channel"), F.sum("revenue").alias("revenue")).where("revenue is not null")
    # Only buyers' visits need an order; a monitoring agent without purchases drops out here.
    paths = in_order(checkpoint(visits.join(whole.select("fullVisitorId"), "fullVisitorId", "left_semi")))
    credit = (whole.select("channel", F.col("revenue").alias("first"), zero.alias("last"), F.lit(0.0).alias("linear"))
              .union(visits.select("channel", zero, F.coalesce("revenue", zero), F.lit(0.0)))
              .union(shared_credit(paths).select("channel", zero, zero, "credit")))
    return credit.groupBy(F.col("channel").alias("channelGrouping")).agg(
        micros_to_units(F.sum("first")).alias("first_touch_revenue"), micros_to_units(F.sum("last")).alias("last_touch_revenue"),
        micros_to_units(F.sum("linear")).alias("linear_revenue"))


def channel_attribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Revenue credited to the channel of each purchase's first visit, of its own visit, and evenly to all visits before it."""
    return channel_attribution_of(read_sessions(spark, table_dir))


def journey_steps(placed: DataFrame) -> DataFrame:
    """How often journeys go from one place (`before`) to the next (`after`); a purchase ends one, the next visit starts another.

    Every visit is put beside the one before it by an aggregation on (visitor, place), so no
    visitor's visits have to meet in one task.
    """
    here = placed.select("fullVisitorId", "place", F.col("channel").alias("after"), F.lit(None).cast("string").alias("before"), F.lit(None).cast("boolean").alias("ended"))
    passed = placed.select("fullVisitorId", F.col("place") + 1, F.lit(None).cast("string"), "channel", F.col("revenue").isNotNull())
    pairs = here.union(passed).groupBy("fullVisitorId", "place").agg(*[F.max(c).alias(c) for c in ("after", "before", "ended")])
    channel = lambda name: F.struct(F.lit("channel").alias("kind"), F.col(name).alias("name"))
    end = lambda kind: F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("name"))
    steps = pairs.where("after is not null or not ended").select(
        F.when(F.coalesce("ended", F.lit(True)), end(START)).otherwise(channel("before")).alias("before"),
        F.when(F.col("after").isNull(), end(LOST)).otherwise(channel("after")).alias("after"))
    bought = placed.where("revenue is not null").select(channel("channel").alias("before"), end(BOUGHT).alias("after"))
    return steps.union(bought).groupBy("before", "after").agg(F.count("*").alias("steps"))


def removal_effects(steps: dict[tuple, int], channels: list[str]) -> list[float | None]:
    """Share of purchases that the model loses without each channel; None if it never buys.

    `steps` counts moves between (kind, name) pairs. A journey is an absorbing Markov chain. With N, the expected
    visits to each channel from each other, a journey reaches channel c at all with chance (s N)_c / N_cc.
    """
    place = {("channel", c): i for i, c in enumerate(channels)}
    moves, buys, start = np.zeros((len(channels), len(channels))), np.zeros(len(channels)), np.zeros(len(channels))
    lost = np.zeros(len(channels))
    for (before, after), n in steps.items():
        if before[0] == START:
            start[place[after]] += n
        elif after[0] == "channel":
            moves[place[before], place[after]] += n
        else:
            (buys if after[0] == BOUGHT else lost)[place[before]] += n
    from_each = np.maximum(moves.sum(axis=1) + buys + lost, 1)
    expected = np.linalg.inv(np.eye(len(channels)) - moves / from_each[:, None])
    chance = expected @ (buys / from_each)
    start = start / max(start.sum(), 1)
    whole = start @ chance
    if not whole:
        return [None] * len(channels)
    return np.clip((start @ expected) / np.diag(expected) * chance / whole, 0, 1).tolist()


def channel_removal_effect_of(sessions: DataFrame) -> DataFrame:
    visits = checkpoint(visits_of(sessions))
    steps = {(tuple(r["before"]), tuple(r["after"])): r["steps"] for r in journey_steps(in_order(visits)).collect()}
    known = visits.groupBy("channel").agg(F.count("*").alias("visits"), F.sum("revenue").alias("revenue")).orderBy("channel").collect()
    effects = removal_effects(steps, [r["channel"] for r in known]) if known else []
    revenue, whole = sum(r["revenue"] or 0 for r in known) / 1e6, sum(e or 0 for e in effects)
    rows = [(r["channel"], r["visits"], e, revenue * e / whole if whole else 0.0) for r, e in zip(known, effects)]
    return sessions.sparkSession.createDataFrame(rows, "channelGrouping string, visits long, removal_effect double, revenue double")


def channel_removal_effect(spark: SparkSession, table_dir: str) -> DataFrame:
    """Purchases that the shop would lose without each channel, and revenue shared out accordingly.

    Only the counts of steps between channels reach the driver: at most one for each pair of channels.
    """
    return channel_removal_effect_of(read_sessions(spark, table_dir))


RETURN_PURCHASE_CURVE_SQL = """
WITH dated AS (SELECT fullVisitorId, totals, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day FROM web_sessions WHERE regexp_full_match(date, '[0-9]{8}')),
visitors AS (SELECT min(day) FILTER (WHERE totals.newVisits = 1) AS first_day,
                    min(day) FILTER (WHERE totals.transactions > 0 AND totals.newVisits IS NULL) AS bought
             FROM dated WHERE day IS NOT NULL GROUP BY fullVisitorId),
times AS (SELECT date_diff('day', first_day, coalesce(bought, (SELECT max(day) FROM dated))) AS days, bought IS NOT NULL AS buyer
          FROM visitors WHERE first_day IS NOT NULL AND (bought IS NULL OR bought >= first_day)),
counts AS (SELECT days, sum(count(*)) OVER (ORDER BY days DESC) AS at_risk, count(*) FILTER (WHERE buyer) AS buyers FROM times GROUP BY days)
SELECT CAST(days AS BIGINT) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(buyers AS BIGINT) AS buyers,
       1 - product(1 - buyers::DOUBLE / at_risk) OVER (ORDER BY days) AS buyer_share
FROM counts WHERE buyers > 0
"""


def return_purchase_curve_of(sessions: DataFrame) -> DataFrame:
    dated = sessions.select("fullVisitorId", "totals", valid_day().alias("day")).where("day is not null")
    last = dated.agg(F.max("day")).first()[0]
    visitors = dated.groupBy("fullVisitorId").agg(F.min(F.when(is_first_visit(), F.col("day"))).alias("first"),
                                                  F.min(F.when(is_return_purchase(), F.col("day"))).alias("bought"))
    times = visitors.where("first is not null and (bought is null or bought >= first)").groupBy(
        F.date_diff(F.coalesce("bought", F.lit(last)), "first").cast("long").alias("days")).agg(
        F.count("*").alias("visitors"), F.count("bought").alias("buyers"))
    # One row for each number of days: bounded by the calendar, not by the table.
    counts, rows, without = times.orderBy("days").collect(), [], 1.0
    at_risk = sum(r["visitors"] for r in counts)
    for r in counts:
        if r["buyers"]:
            without *= 1 - r["buyers"] / at_risk
            rows.append((r["days"], at_risk, r["buyers"], 1 - without))
        at_risk -= r["visitors"]
    return sessions.sparkSession.createDataFrame(rows, "days long, at_risk long, buyers long, buyer_share double")


def return_purchase_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of first-time visitors who have bought on a return visit after each number of days.

    The Kaplan-Meier estimate: late visitors, who have had less time to return, count only while they were watched.
    """
    return return_purchase_curve_of(read_sessions(spark, table_dir))
