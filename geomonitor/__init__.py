"""geomonitor: fleet-scale analytics for unattended resistivity-monitoring sites on Spark.

The package turns the landed output of monitoring sites (project database tables, battery
logger lines, instrument logs and the file listing of the landing folders) into a task
catalog, telemetry series, dashboard views, quality reports and inversion exports.

Layout:

* ``sources``   -- readers of the landing listing, logger files, project databases, archives
* ``functions`` -- column expressions shared by the operators (parsing, formatting)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks
* ``plans``     -- one function per named job or query, taking ``(spark, root)``
* ``streaming`` -- incremental and streaming refreshes
"""

__all__ = ["session", "tables"]
