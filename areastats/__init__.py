"""areastats: official small-area statistics turned into analysis-ready tables with Spark.

Sub-packages:

- ``functions``: Column expressions (locale numbers, periods, codes, labels).
- ``operators``: DataFrame operations (projection, levels, pivots, roll-ups, joins,
  global ordering).
- ``sources``: readers and writers (Parquet tables, delimited text, JSON records,
  web-page links, portal catalogs and datastore pages, stored datasets).
- ``plans``: the dataset pipelines (income atlas, census, price indices, register).
- ``streaming``: incremental ingestion into keyed targets.
- ``jobs``: one runnable function per job, taking a session and a data folder.
"""

__version__ = "0.2.0"
