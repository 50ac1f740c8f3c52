"""roomcast: booking-cancellation data and model jobs on Spark.

Subpackages: ``sources`` (declared schemas, reads and writes), ``functions``
(column expressions and registered feature functions), ``operators`` (cleaning,
splitting, preprocessing, feature tables, change feeds, request logs, metrics,
models), ``streaming`` (incremental sync and streaming jobs) and ``plans`` (the
jobs, each a function of ``(spark, data_dir)``).
"""

__version__ = "0.1.0"
