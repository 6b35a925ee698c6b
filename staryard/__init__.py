"""staryard: build and maintain star-schema warehouses with PySpark.

The library is a set of plain DataFrame functions:

* ``staryard.functions``  scalar column helpers (surrogate keys, text forms, clocks, times)
* ``staryard.operators``  general operators (dedup, dimensions, calendars, lookups,
  incremental merge, data checks, profiling)
* ``staryard.sources``    sources and sinks (raw tables, CSV, JDBC, stored tables, facts)
* ``staryard.plans``      the flight and hotel booking warehouse assembled from them
* ``staryard.streaming``  keeping a fact current from a continuous feed
"""

__version__ = "0.1.0"
