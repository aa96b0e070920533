"""Reading text exports of the operational database into typed catalog tables.

An export holds one row per line with tab-separated fields, as PostgreSQL's
``COPY ... TO`` writes it: ``\\N`` is null, and a backslash escapes tabs, line
breaks and itself.  Null and the empty text stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.sources import schemas
from linkpulse.sources.tables import DATABASE_COLUMNS

ESCAPES = {r"\t": "\t", r"\n": "\n", r"\r": "\r", r"\b": "\b", r"\f": "\f", r"\v": "\v"}
# Stands for an escaped backslash while the other escapes are undone; the database cannot store it.
HELD = "\0"


def unescaped(field: Column) -> Column:
    """The value of an exported field; null for ``\\N``."""
    value = F.replace(field, F.lit("\\\\"), F.lit(HELD))
    for written, meant in ESCAPES.items():
        value = F.replace(value, F.lit(written), F.lit(meant))
    return F.when(field != r"\N", F.replace(value, F.lit(HELD), F.lit("\\")))


def typed(value: Column, kind: T.DataType) -> Column:
    """An exported text as a value of its column's type, or null if it is none; times carry their offset."""
    if isinstance(kind, T.TimestampType):
        return F.when(value.rlike(r"[+-]\d\d(:\d\d)?$"), F.regexp_replace(value, r"([+-]\d\d)$", "$1:00").try_cast(kind))
    return value.try_cast(kind)


def read_export(spark: SparkSession, path: str, name: str, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of the exported table ``name`` (``links`` or ``users``), and the lines that do not fit with the reason.

    ``columns`` are the database's column names in the order of the export; by
    default the order of the catalog table.  The rejected lines have the
    columns ``line`` and ``reason``: a wrong number of fields, a value of the
    wrong type, or no value where the table needs one.
    """
    schema = schemas.TABLES[name]
    order = columns or [DATABASE_COLUMNS.get(field.name, field.name) for field in schema]
    fields = F.split("line", "\t", -1)
    at = {field.name: order.index(DATABASE_COLUMNS.get(field.name, field.name)) for field in schema}
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    texts = lines.select("line", F.size(fields).alias("n_fields"),
                         *[unescaped(F.get(fields, F.lit(i))).alias(f"text_{column}") for column, i in at.items()])
    values = texts.select("*", *[typed(F.col(f"text_{field.name}"), field.dataType).alias(field.name) for field in schema])
    reason = F.when(F.col("n_fields") != len(order), F.concat(F.lit(f"{len(order)} fields expected, found "), "n_fields"))
    for field in schema:
        wrong = F.col(f"text_{field.name}").isNotNull() & F.col(field.name).isNull()
        reason = reason.when(wrong, f"{field.name} is no {field.dataType.simpleString()}")
    for column in [field.name for field in schema if not field.nullable]:
        reason = reason.when(F.col(column).isNull(), f"{column} is missing")
    judged = values.withColumn("reason", reason)
    return (judged.filter(F.col("reason").isNull()).select(*schema.names),
            judged.filter(F.col("reason").isNotNull()).select("line", "reason"))
