"""storelens: retail analytics for an online shop's operational tables, on Spark.

``sources`` loads the ten shop tables, ``plans`` holds the sales filter and the jobs
(reports, ingest, incremental loads), ``operators`` the analytics as DataFrame
functions, ``functions`` exact arithmetic and global ranking helpers, and ``streaming``
the Structured Streaming jobs.
"""
