"""facetry: build and query faceted data releases on Apache Spark.

A release is a set of Parquet datasets (source rows plus SQL-derived display
columns), the selectable value lists ("facets") of their filters, and a small
catalog that tells a portal which views, columns and filters exist.  The
package prepares releases and answers portal requests against them using
DataFrame operations only, so every step runs distributed.

Sub-packages:

* ``sources``   reading CSV/Parquet inputs, writing and registering tables
* ``functions`` column builders (labels, links, locations, bins, numbers)
* ``operators`` DataFrame operators: derive, filters, facets, intervals,
                catalog tables, integrity checks, views
* ``plans``     multi-step jobs: dataset transforms, release build and
                replacement, replay of logged portal requests
* ``streaming`` Structured Streaming variants of dataset and facet upkeep
* ``jobs``      ready-made jobs of ``(spark, folder)`` over a folder of tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
