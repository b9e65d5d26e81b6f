"""riverbend: batch and stream analytics jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``sources``   readers: tables, text files, delimited lines, message logs, JDBC.
* ``sinks``     writers: text/CSV files, declared tables, message logs, JDBC, list stores.
* ``functions`` column-level helpers: tokenizers, string/number/time/collection transforms, UDFs.
* ``operators`` DataFrame -> DataFrame building blocks: joins, ranking, partitioning,
                windows, watermark classification, keyed running state, sliding top-N.
* ``streaming`` Structured Streaming jobs with checkpoints and stateful operators.
* ``plans``     ready-made jobs over the standard input tables, each a function
                ``(spark, base_dir) -> DataFrame``.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's Python task code by value, so executors need no install
# of this package to run its pandas UDFs and stateful functions.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
