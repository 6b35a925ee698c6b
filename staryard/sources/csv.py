"""CSV interchange files that round-trip every value, NULL and type.

Written as headed CSV, one output folder per table:

* NULL is an unquoted empty field; the empty string is a quoted ``""``;
* every other text is written as stored: ``NA`` and ``\\N`` stay text, spaces are kept
  (Spark trims them by default when writing), quotes are doubled, and line breaks sit
  inside quotes;
* doubles use the shortest text that reads back exactly; decimals keep their scale.

Read back with the table's declared schema (no type is guessed) and ``FAILFAST``, so a
value that does not parse fails the job instead of turning into NULL. Spark's reader
treats an unquoted empty field and ``""`` alike unless the NULL marker differs from the
empty string, so reading maps unquoted empties to a NUL character: the source database
cannot store NUL in text, so no real value is taken for a NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Marker the reader reports for an unquoted empty field, i.e. a written NULL.
READ_NULL_MARKER = "\u0000"


# Second column of one-column files: a NULL would otherwise be a blank line, which readers skip.
FILLER = "_line"

# Each file is read by one task, as values may hold line breaks.
ROWS_PER_FILE = 1_000_000


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """Write ``df`` as headed CSV at ``path``, replacing the previous output by default.

    ``compression`` may be ``gzip``: the files are then a fraction as large, and ``csv_scan`` reads them alike.
    """
    if len(df.columns) == 1:
        df = df.withColumn(FILLER, F.lit(1))
    (df.write.mode(mode).options(**_COMMON).option("nullValue", "").option("maxRecordsPerFile", ROWS_PER_FILE)
     .option("compression", compression).csv(path))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV written by ``csv_sink``.

    With a ``schema`` the values are parsed as declared and a bad value fails the job;
    without one, types are inferred (only for exploring unknown files).
    """
    reader = (spark.read.options(**_COMMON).option("multiLine", "true")
              .option("nullValue", READ_NULL_MARKER).option("mode", "FAILFAST"))
    if schema is None:
        return reader.option("inferSchema", "true").csv(path).drop(FILLER)
    if len(schema) == 1:
        schema = T.StructType([*schema.fields, T.StructField(FILLER, T.IntegerType())])
    return reader.schema(schema).option("enforceSchema", "false").csv(path).drop(FILLER)
