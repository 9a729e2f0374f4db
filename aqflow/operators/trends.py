"""PM2.5 over the years, and how exports that arrived later changed its monthly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from aqflow.functions.columns import month_key
from aqflow.functions.joins import dimension


def long_term_trend(readings: DataFrame) -> DataFrame:
    """Yearly change of PM2.5 at each station: the median over all pairs of years of one calendar month.

    Comparing only equal months cancels the seasons out, and the median keeps single bad months from
    deciding.  ``pairs`` counts the comparisons, ``rising`` and ``falling`` those above and below 0.
    """
    means = (readings.where(F.col("pm25").isNotNull()).groupBy("station_id", F.month("ts").alias("month"), F.year("ts").alias("year"))
             .agg(F.avg("pm25").alias("mean")))
    # A calendar month has one mean a year, so its list is as long as the record has years.
    years = means.groupBy("station_id", "month").agg(F.collect_list(F.struct("year", "mean")).alias("years"))
    later = F.filter("years", lambda y: y["year"] > F.col("one.year"))
    pairs = (years.select("station_id", "years", F.explode("years").alias("one")).select("station_id", "one", F.explode_outer(later).alias("other"))
             .select("station_id", ((F.col("other.mean") - F.col("one.mean")) / (F.col("other.year") - F.col("one.year"))).alias("change")))
    return pairs.groupBy("station_id").agg(F.count("change").alias("pairs"), F.median("change").alias("trend_per_year"),
                                           F.count_if(F.col("change") > 0).alias("rising"), F.count_if(F.col("change") < 0).alias("falling"))


def monthly_mean_revisions(deliveries: DataFrame, files: DataFrame, readings: DataFrame, stations: DataFrame) -> DataFrame:
    """What each export file did to the monthly PM2.5 means of its station, in the order in which files arrived.

    A delivery replaces what was known of its reading, stored ``readings`` included; within a file the last
    row counts.  Each reading yields only the change it makes, and these changes are added up per file
    before they are put in order, so no month of readings is ever gathered.
    """
    delivered = (deliveries.groupBy("station_name", "ts", "source_file").agg(F.max(F.struct("row_no", "pm25")).alias("last"))
                 .join(dimension(files.select("source_file", "arrived_at")), "source_file")
                 .select("station_name", "ts", "source_file", "arrived_at", "last.pm25"))
    stored = readings.join(dimension(stations.select("station_id", "station_name")), "station_id").select("station_name", "ts", "pm25")
    # What was stored has no file and comes first.
    arrival = [F.col("source_file").isNotNull(), F.col("arrived_at"), F.col("source_file")]
    known = delivered.unionByName(stored, allowMissingColumns=True).withColumn(
        "before", F.lag("pm25").over(W.partitionBy("station_name", "ts").orderBy(*arrival)))
    value = lambda c: F.coalesce(c, F.lit(0.0))
    changes = known.groupBy("station_name", month_key("ts").alias("month"), "source_file", "arrived_at").agg(
        F.sum(value("pm25") - value("before")).alias("total"), (F.count("pm25") - F.count("before")).alias("n"))
    month = W.partitionBy("station_name", "month").orderBy(*arrival)
    so_far = month.rowsBetween(W.unboundedPreceding, 0)
    means = changes.withColumns({"readings": F.sum("n").over(so_far), "total": F.sum("total").over(so_far), "revision": F.count("source_file").over(so_far)})
    means = means.withColumn("avg_pm25", F.when(F.col("readings") > 0, F.col("total") / F.col("readings")))
    return (means.withColumn("previous_pm25", F.lag("avg_pm25").over(month)).where(F.col("source_file").isNotNull())
            .select("station_name", "month", "source_file", "revision", "arrived_at", "readings", "avg_pm25", "previous_pm25"))
