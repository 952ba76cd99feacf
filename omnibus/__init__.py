"""omnibus: Spark-native analytics over bus position reports.

The package turns raw vehicle position feeds of a public transport fleet into
delay, stop, congestion, operator and forecasting results.  Every operator is
a function from DataFrames to DataFrames, so one plan covers all lines and all
days at once and Spark decides how to partition and shuffle the work.

Layout:

* ``omnibus.schema``      -- the position report record and its column names.
* ``omnibus.session``     -- session defaults and the shared work folder.
* ``omnibus.sources``     -- table readers, feed-line parsing, result reloads, sinks.
* ``omnibus.functions``   -- column expressions: time formats, geometry, text.
* ``omnibus.operators``   -- cleaning, stop sequences, transit measures,
  profiling, time series, regression and ARIMA forecasting.
* ``omnibus.plans``       -- jobs over a data folder: named queries, the
  monthly run, incremental loading and late-report merging.
* ``omnibus.streaming``   -- the same results kept up to date from streams.
"""

__version__ = "0.1.0"
