"""roadflow: road journey-time analytics on Apache Spark.

The library turns raw link travel-time feeds (observations, route links and
junction sites) into a clean star schema and answers the traffic questions a
dashboard asks of it: peak hours, weekday patterns, travel-time
distributions, busiest junctions and origin-destination pairs, slowest routes
and daily route trends.

Layout:

- ``functions``  Column expressions (stamp parsing, value rules, labels).
- ``sources``    Readers and writers: parquet tables, landed CSV lines, CSV
                 export, atomic table replacement.
- ``operators``  DataFrame -> DataFrame building blocks (staging models,
                 dimensions, fact, analysis frame, KPIs, charts, checks).
- ``plans``      Whole jobs over named tables, each a function of
                 ``(spark, tables_dir)`` returning a DataFrame.
- ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
