"""pricelake: grocery listing analytics on Apache Spark.

Starting from captured retailer listing pages and raw scraper rows, the
package extracts product tiles, cleans names, prices and pack sizes, keeps a
partitioned Parquet lake of dated snapshots, and derives price-history
reports (daily prices, changes, indices, comparisons between retailers).

Every job is a DataFrame -> DataFrame function, so Catalyst can prune columns,
push filters into the Parquet scan and pick join strategies.  The only Python
that runs on executors is the HTML tokenizer in
:mod:`pricelake.functions.html`, applied per Arrow batch.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
