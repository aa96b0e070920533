"""Click-stream analytics for short links, built on Spark DataFrames.

The package turns redirect logs and click messages into typed click tables,
keeps a minute rollup current in batch or with Structured Streaming, and
answers the analytics questions a link owner asks (series, top links,
breakdowns) for every owner at once.  It also maintains the link catalog in
bulk: validation, creation, deletion, user registration and repair jobs.

Layout:

* ``sources``   declared schemas, table readers, the click wire format, and
                partition-aware writers.
* ``functions`` column expressions shared by the operators (time buckets,
                URI hosts, IP addresses, user agents, text rules).
* ``operators`` DataFrame -> DataFrame transforms; no I/O, no clock.
* ``streaming`` checkpointed Structured Streaming jobs built on the operators.
* ``plans``     ready-to-run jobs of ``(spark, data_dir)`` with default parameters.
"""

__version__ = "0.1.0"
