"""Ready-made jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the input tables
as ``<name>.parquet`` (definition tables and datasets alike) and returns a
DataFrame.  Jobs that write (dataset transforms, releases, streams) write
under the shared folder named by ``spark.checkpoint.dir``.
"""
