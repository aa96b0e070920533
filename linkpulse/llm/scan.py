"""Running a per-text function over a whole text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def scan_texts(docs: DataFrame, id_col: str, text_col: str, find: Callable[[str], tuple],
               fields: list[T.StructField]) -> DataFrame:
    """``doc_id`` and the values that ``find`` returns for each text; null texts count as empty.

    Rows stay where they are: no shuffle, and one output row for every input row.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find(text.as_py() or "") for text in batch.column(1)]
            columns = list(zip(*rows)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, type=f.type) for c, f in zip(columns, list(arrow)[1:])]], schema=arrow)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
