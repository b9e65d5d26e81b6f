"""Ready-made jobs over the standard input tables.

Every job is a function ``job(spark, base_dir, ...) -> DataFrame`` that reads
``<base_dir>/<table>.parquet``; extra keyword arguments (sizes, output
folders, endpoints) have defaults.  Modules group the jobs by input:
``counters``, ``sales``, ``people``, ``trades``, ``sensors``, ``lines``,
``items``, ``text`` and ``connectors``.
"""
