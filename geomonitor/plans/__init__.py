"""One function per named job or query.

Every plan takes ``(spark, root, ...)``: ``root`` is the folder of landed tables (see
``geomonitor.tables``), the rest are the job's parameters with their defaults. A plan
returns the lazy result DataFrame; jobs that store results have a ``write_*`` companion.
"""
