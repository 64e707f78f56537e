"""Packing tokenized documents into training sequences of one fixed length.

Harmonic packing: a piece of n tokens belongs to class k = capacity // n, the
number of such pieces that one sequence holds. Each sequence of class k takes
exactly k pieces of its class and is then complete. Nothing depends on other
workers, so every partition packs on its own in one pass, without a shuffle,
and keeps fewer than ``capacity`` tokens of each class in memory.

Documents may be cut freely. A piece that would leave more than ``slack``
tokens of its sequences empty gives up a part of exactly ``capacity // (k+1)``
tokens and goes on with the rest. What is left of the classes at the end of a
partition is packed together, largest first.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.llm.tokens import as_uint32, encoder

_FLUSH_BYTES = 8_000_000


def cut_lengths(n: int, capacity: int, slack: int, smallest: int) -> list[int]:
    """How a document of ``n`` tokens is cut into pieces, in order."""
    pieces = [capacity] * (n // capacity)
    n %= capacity
    while n:
        k = capacity // n
        if n <= smallest or capacity - k * n <= slack:
            pieces.append(n)
            break
        pieces.append(capacity // (k + 1))
        n -= pieces[-1]
    return pieces


class _Packer:
    """Packs one partition's pieces and holds rows until they are sent."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []
        self.bytes = 0

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next, offset))
            offset += piece[2]
            self.bytes += len(piece[3])
        self.next += 1

    def add(self, piece: tuple) -> None:
        k = self.capacity // piece[2]
        if k == 1:
            return self._close([piece])
        held = self.open.setdefault(k, [])
        held.append(piece)
        if len(held) == k:
            self._close(self.open.pop(k))

    def finish(self) -> None:
        """Pack the incomplete classes together: each sequence takes the
        largest pieces that still fit."""
        rest = sorted((p for held in self.open.values() for p in held), key=lambda p: p[2])
        lengths = [p[2] for p in rest]
        while rest:
            taken, room = [], self.capacity
            while lengths and (at := np.searchsorted(lengths, room, "right")):
                room -= lengths.pop(at - 1)
                taken.append(rest.pop(at - 1))
            self._close(taken)


def packed(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
           capacity: int = 1024, end_id: int = 0, slack: int = 32, smallest: int = 64) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and pack all of them.

    One row per piece: the id; ``start`` and ``length`` of the piece in the
    document's tokens; ``ids``, its tokens as little-endian unsigned 32-bit
    integers; ``doc_tokens``, the document's length with its end; the
    ``sequence_id`` and the ``offset`` there. Each token lies in one piece.
    A null or empty text is one piece that holds the end alone. Null ids and
    repeated rows are documents like others; other columns are ignored. An
    empty table gives no rows.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType
    schema = T.StructType([
        T.StructField(id_column, kind), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        end = array("I", [end_id]).tobytes()
        id_type = None

        def flush() -> pa.RecordBatch:
            columns = zip(*packer.rows)
            types = (id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            out = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], schema.names)
            packer.rows, packer.bytes = [], 0
            return out

        for batch in batches:
            id_type = batch.column(0).type
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                keys = part.column(0).to_pylist()
                for key, ids in zip(keys, encode.encode(part.column(1).to_pylist())):
                    ids = as_uint32(ids, encode.dtype) + end
                    total, start = len(ids) // 4, 0
                    for n in cut_lengths(total, capacity, slack, smallest):
                        packer.add((key, start, n, ids[4 * start:4 * (start + n)], total))
                        start += n
                if packer.bytes >= _FLUSH_BYTES:
                    yield flush()
        packer.finish()
        if packer.rows:
            yield flush()

    return source.mapInArrow(pack, schema)
