"""fleetscope: vehicle-fleet analytics on Apache Spark.

The package turns fleet records (vehicles, drivers, trips, alerts, service
records, installed sensors) and nested telemetry documents (sensor readings,
driving events, road observations) into the reports a fleet operations team
looks at: utilisation, service backlog, driver risk, alert statistics, hourly
speeds, latest vehicle state, battery health and road conditions.

Layout:

* ``schemas``    declared Spark schemas of the nine datasets.
* ``functions``  column helpers shared by the reports (UTC time, exact means,
                 battery bands, document de-duplication).
* ``sources``    readers and writers: declared-schema table and document reads,
                 the date-partitioned readings layout, extract merging and the
                 dataset overview.
* ``operators``  the reports themselves, as functions from DataFrames to a
                 DataFrame, plus reshaping for charts.
* ``models``     Spark ML jobs (road-condition classifier, behaviour clusters,
                 battery anomalies).
* ``streaming``  Structured Streaming versions of the live views.
* ``plans``      runnable jobs: each reads the tables from a location and runs
                 one report with its default parameters; the refresh entry
                 points save whole groups of reports; ``plans.tables``
                 registers the datasets as SQL views.

``python -m fleetscope list`` names the jobs and ``python -m fleetscope run``
runs one from a shell or under ``spark-submit``.
"""

__version__ = "0.1.0"
