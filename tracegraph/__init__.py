"""tracegraph: system-provenance analytics on Apache Spark.

Landed broker messages (base64 of zlib of W3C PROV-JSON) are turned into
machine, vertex, edge, attribute and decoded-identifier tables with plain
DataFrame operations, in batch and under Structured Streaming.
"""

import sys

__version__ = "0.1.0"

# Python functions that run inside tasks (the inflate UDF, grouped pandas
# functions) are shipped by value, so executors need not have this package
# installed.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
