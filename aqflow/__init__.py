"""aqflow: air-quality monitoring data on Spark.

Loads raw 15-minute station exports into de-duplicated, month-partitioned
tables, rolls them up to daily summaries, and answers trend, exceedance,
wind, station-comparison, search and data-quality questions as DataFrame
functions that scale with the number of stations and readings.
"""
