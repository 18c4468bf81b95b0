"""Product-review warehouse on Spark.

Raw rating lines and a catalogue of Python-literal product records become a
Parquet star schema (one review fact table, seven dimensions).  Recommendation
and analytics jobs run over that schema as DataFrame functions, so Catalyst
plans every step and the work is spread over the cluster.

Layout:

* ``sources``   - ingest of raw lines, Parquet table storage, raw-table readers
* ``functions`` - reusable column expressions and the per-record literal parser
* ``operators`` - unnesting, warehouse builders, recommendations, analytics,
                  graph, mining and sketch jobs
* ``plans``     - whole jobs that write tables (build, staging, refresh, merge)
* ``streaming`` - Structured Streaming jobs over the review stream
* ``jobs``      - one function per named query, taking ``(spark, data_dir)``
"""

import sys

from pyspark import cloudpickle

# Functions shipped to Python workers (Arrow batch helpers) are pickled by
# value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas"]
