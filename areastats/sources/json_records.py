"""JSON tables whose fields are named by position.

Schema inference sorts JSON fields by name, which would break naming by position, so
the reader is always given the fields in file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json_records(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    names: Sequence[str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read JSON objects (an array per file, or one per line) as text columns.

    ``fields`` are the JSON field names in file order; ``names`` renames them by
    position.  Values are kept as text, without padding or trimming.
    """
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    df = spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)
    if names is not None:
        if len(names) != len(fields):
            raise ValueError("names must match the fields one to one")
        df = df.toDF(*names)
    return df
