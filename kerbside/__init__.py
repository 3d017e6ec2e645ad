"""kerbside: road-traffic video analytics on Apache Spark.

The package turns a road camera's recordings into one row per passing
vehicle and reports on those rows.  Every stage is a Spark job:

* ``operators``  pure ``DataFrame -> DataFrame`` building blocks (segment
  planning, detection clean-up, tracking, measurement, reports).
* ``functions``  column expressions shared by the operators.
* ``sources``    readers with fixed schemas and the stores the jobs write.
* ``plans``      the named jobs, each a function of ``(spark, base_dir)``
  that reads the input tables under ``base_dir`` and returns a DataFrame.
* ``streaming``  Structured Streaming versions of the ingest, tracking and
  reporting jobs.
"""

from kerbside.config import TrafficConfig, DEFAULT_CONFIG

__all__ = ["TrafficConfig", "DEFAULT_CONFIG"]
