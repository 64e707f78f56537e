"""Applying a function to every text of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH_CHARS = 1 << 24  # text that is taken up before results are handed back


def with_results(docs: DataFrame, keep: Sequence[str], text_column: str, results: T.StructType, kinds: Sequence[pa.DataType],
                 function: Callable[[str], tuple[Any, ...]]) -> DataFrame:
    """``keep`` and the fields of ``results``, which ``function`` returns for
    each text; a null text counts as empty. ``kinds`` are the fields' types in
    Arrow. Columns of ``keep`` that are named like a result are replaced."""
    kept = [c for c in keep if c not in results.names]
    rows = docs.select(F.struct(F.lit(0), *kept).alias("row"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("result", results)])
    kind = pa.struct(list(zip(results.names, kinds)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, first, chars, found = batch.column("row"), 0, 0, []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                found.append(dict(zip(results.names, function(text))))
                chars += len(text)
                if chars > _BATCH_CHARS or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([row.slice(first, len(found)), pa.array(found, kind)],
                                                     ["row", "result"])
                    first, chars, found = i + 1, 0, []

    return rows.mapInArrow(apply, schema).select(*[F.col("row")[c].alias(c) for c in kept], "result.*")
