"""Daily sales of each acquisition channel, forecast from its trend and its weekdays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.functions.columns import micros_to_units
from visitlens.plans.journeys import visits_of
from visitlens.session import checkpoint
from visitlens.sources.tables import read_sessions

DAYS_AHEAD = 365
LEAST_HISTORY = 8  # with fewer days in a row, no weekday comes twice and no trend can be told


def sales_forecast_of(sessions: DataFrame, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    visits = visits_of(sessions).where("day is not null")
    number = F.unix_date("day").cast("long").alias("day")
    sales = checkpoint(visits.groupBy("channel", number).agg(F.sum("revenue").alias("revenue")))
    first, last = sales.agg(F.min("day"), F.max("day")).first()
    if first is None or last - first + 1 < LEAST_HISTORY:
        return sessions.sparkSession.createDataFrame([], "channelGrouping string, date string, forecast double, typical_error double")
    span = lambda a, b: F.explode(F.sequence(F.lit(a), F.lit(b))).alias("day")
    quiet = sales.select("channel").distinct().select("channel", span(first, last), F.lit(0).cast("long").alias("revenue"))
    history = sales.union(quiet).groupBy("channel", "day").agg(F.coalesce(micros_to_units(F.sum("revenue")), F.lit(0.0)).alias("sold"))
    # The trend is the slope that remains when each weekday is measured from its own mean.
    weekday, channel = Window.partitionBy("channel", "weekday"), Window.partitionBy("channel")
    own = history.withColumn("weekday", F.col("day") % 7).withColumns({"mean_day": F.avg("day").over(weekday), "level": F.avg("sold").over(weekday)})
    later, more = F.col("day") - F.col("mean_day"), F.col("sold") - F.col("level")
    slope = F.sum(later * more).over(channel) / F.sum(later * later).over(channel)
    off = more - F.col("slope") * later
    fitted = own.withColumn("slope", slope).withColumn("error", F.sqrt(F.avg(off * off).over(channel)))
    levels = fitted.select("channel", "weekday", "mean_day", "level", "slope", "error").dropDuplicates(["channel", "weekday"])
    ahead = levels.select("*", span(last + 1, last + days_ahead)).where(F.col("day") % 7 == F.col("weekday"))
    return ahead.select(F.col("channel").alias("channelGrouping"), F.date_format(F.date_from_unix_date(F.col("day").cast("int")), "yyyyMMdd").alias("date"),
                        F.round(F.col("level") + F.col("slope") * (F.col("day") - F.col("mean_day")), 2).alias("forecast"),
                        F.round("error", 2).alias("typical_error"))


def sales_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Next year's daily revenue of each channel: a straight trend plus a level for each weekday, fitted by least squares.

    The fit sees one row for each channel and day, however many visits there are. `typical_error` is how far
    the model was off on a day of the past.
    """
    return sales_forecast_of(read_sessions(spark, table_dir))
