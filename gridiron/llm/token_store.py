"""Token ids in binary shards with constant-time access by document key.

A shard file holds, in this order:

- the ids of its documents, back to back, in ascending key order, each a
  little-endian unsigned integer of 2 or 4 bytes;
- the places: for each slot of the index the fingerprint of its key (8 bytes),
  the document's first id in the shard (8) and its number of ids (8);
- the levels of the minimal perfect hash, one bit array after another;
- the header as JSON, its length (8 bytes) and the letters TOKSHARD.

The hash sends each of n keys to a slot of its own among n slots. On each
level a key's hash picks a bit; keys that pick one alone keep it, the others
go on to the next level. A key's slot is the number of kept bits before its
own. The fingerprint tells keys of the shard from all others.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm import files
from gridiron.llm.tokens import encoder

_MAGIC = b"TOKSHARD"
_PLACE = np.dtype([("print", "<u8"), ("start", "<i8"), ("n", "<i8")])


def _hashed(keys: np.ndarray, level: int) -> np.ndarray:
    """A well mixed 64-bit hash of unsigned keys, another for each level."""
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """Keys for hashes in order, in which equal ones also count how often
    they came before."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]] if len(ordered) else np.zeros(0, bool)
    starts = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    out = np.empty_like(hashes)
    out[order] = _hashed(ordered, 0) + (np.arange(len(first)) - starts).astype("<u8") * np.uint64(0x9E3779B97F4A7C15)
    return out


class KeyIndex:
    """A minimal perfect hash of distinct unsigned 64-bit keys."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # of 0 and 1
        self._before = [np.cumsum(bits, dtype=np.int64) for bits in levels]
        self._base = np.r_[0, np.cumsum([int(b[-1]) for b in self._before])]

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyIndex:
        levels, left = [], keys
        while len(left):
            places = (_hashed(left, len(levels) + 1) % np.uint64(2 * len(left) + 1)).astype(np.int64)
            alone = np.bincount(places, minlength=2 * len(left) + 1) == 1
            levels.append(alone.astype(np.uint8))
            left = left[~alone[places]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; any slot or -1 for a key not in the index."""
        out = np.full(len(keys), -1)
        for level, bits in enumerate(self.levels):
            left = np.flatnonzero(out < 0)
            places = (_hashed(keys[left], level + 1) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[places] == 1
            out[left[hit]] = self._base[level] + self._before[level][places[hit]] - 1
        return out


def write_shards(docs: DataFrame, vocabulary: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and write all ids in
    ascending id order. One row per shard file, in order of ``shard``: its
    ``path``, ``first`` and ``last`` document id, ``n_docs`` and ``n_ids``.

    A null text has no ids but its end. Null ids come first. Rows with equal
    ids lie side by side in one shard, told apart by their order there.
    """
    folder = files.new_folder(docs.sparkSession, "tokens")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    ordered = (source.repartitionByRange("id").sortWithinPartitions("id", "text")
               .select("id", F.xxhash64("id").alias("hash"), "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(vocabulary), TaskContext.get()
        end = np.array([end_id], encode.dtype).tobytes()
        hashes, sizes, first, last, out = [], [], None, None, None
        path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out, first = files.create(path), batch.column("id")[:1]
            last = batch.column("id")[-1:]
            hashes.append(batch.column("hash").to_numpy().view("<u8"))
            for at in range(0, batch.num_rows, 100):
                found = encode.encode(batch.column("text")[at:at + 100].to_pylist())
                sizes += [len(ids) // encode.dtype.itemsize + 1 for ids in found]
                out.write(end.join(found) + end)
        if out is None:
            return
        keys, n = _distinct(np.concatenate(hashes)), np.array(sizes)
        index = KeyIndex.of(keys)
        places = np.zeros(len(n), _PLACE)
        places[index.slots(keys)] = np.rec.fromarrays([keys, np.cumsum(n) - n, n], dtype=_PLACE)
        out.write(places.tobytes())
        for bits in index.levels:
            out.write(np.packbits(bits).tobytes())
        header = json.dumps({"id_bytes": encode.dtype.itemsize, "n_docs": len(n), "n_ids": int(n.sum()),
                             "levels": [len(bits) for bits in index.levels]}).encode()
        out.write(header + len(header).to_bytes(8, "little") + _MAGIC)
        out.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([task.partitionId()]), pa.array([path]), first, last,
             pa.array([len(n)]), pa.array([int(n.sum())])],
            ["shard", "path", "first", "last", "n_docs", "n_ids"])

    return files.stored(ordered.mapInArrow(
        write, f"shard long, path string, first {kind}, last {kind}, n_docs long, n_ids long"), "shards")


class Shard:
    """A shard file opened for keyed access."""

    def __init__(self, path: str):
        self._file = files.open_random(path)
        size = self._file.size()
        tail = self._file.read_at(min(size, 4096), max(0, size - 4096))
        if tail[-8:] != _MAGIC:
            raise ValueError(f"{path} is not a token shard")
        length = int.from_bytes(tail[-16:-8], "little")
        header = json.loads(self._file.read_at(length, size - 16 - length))
        self.dtype = np.dtype(f"<u{header['id_bytes']}")
        start = header["n_ids"] * self.dtype.itemsize
        n_places = header["n_docs"] * _PLACE.itemsize
        self._places = np.frombuffer(self._file.read_at(n_places, start), _PLACE)
        packed = self._file.read_at(size - 16 - length - start - n_places, start + n_places)
        levels, at = [], 0
        for n in header["levels"]:
            levels.append(np.unpackbits(np.frombuffer(packed, np.uint8, -(-n // 8), at), count=n))
            at += -(-n // 8)
        self._index = KeyIndex(levels)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Start and length of documents by the hashes of their keys, in key
        order; length 0 for unknown keys."""
        keys = _distinct(hashes)
        slots = self._index.slots(keys)
        found = self._places[slots] if len(self._places) else np.zeros(len(keys), _PLACE)
        found["n"][(slots < 0) | (found["print"] != keys)] = 0
        return found

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from the shard's id number ``start`` on."""
        return np.frombuffer(self._file.read_at(n * self.dtype.itemsize, start * self.dtype.itemsize), self.dtype)


def read_documents(keys: DataFrame, shards: DataFrame, id_column: str = "doc_id",
                   at_once: int = 4_000_000) -> DataFrame:
    """The ids of the documents with the given keys, from the shard files.

    One row per key that has a document: the id, ``start``, the number of ids
    before the document in all shards, ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers. The k-th row with a repeated key
    gets its k-th document. At most about ``at_once`` ids are read together.
    """
    # One row per shard file, which are as many as the writing tasks.
    listed = shards.orderBy("shard").select("path", "last", "n_ids").collect()
    bases = np.r_[0, np.cumsum([row["n_ids"] for row in listed], dtype=np.int64)].tolist()
    paths, last = [row["path"] for row in listed], [row["last"] for row in listed]
    bounds = F.array(*[F.lit(x).cast(shards.schema["last"].dataType) for x in last[:-1]])
    shard = F.size(F.filter(bounds, lambda b: b.isNull() & F.col("id").isNotNull() | (b < F.col("id"))))
    kind = keys.schema[id_column].dataType.simpleString()
    routed = (keys.select(F.col(id_column).alias("id")).select("id", F.xxhash64("id").alias("hash"), (
        shard if len(last) > 1 else F.lit(0)).alias("shard"))
        .repartition("shard").sortWithinPartitions("shard", "id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((n, part) for batch in batches for n, part in _by_shard(batch))
        for n, parts in groupby(rows, key=lambda r: r[0]):
            own = pa.Table.from_batches([part for _, part in parts])
            if not paths:
                continue
            opened = Shard(paths[n])
            places = opened.places(own.column("hash").to_numpy().view("<u8"))
            known = np.flatnonzero(places["n"])
            order = known[np.argsort(places["start"][known])]
            ends = places["start"][order] + places["n"][order]
            while len(order):
                start = int(places["start"][order[0]])
                taken = max(1, int(np.searchsorted(ends, start + at_once, "right")))
                ids = opened.ids(start, int(ends[taken - 1]) - start).astype("<u4").tobytes()
                now, starts = order[:taken], places["start"][order[:taken]]
                cuts = [(4 * int(a), 4 * int(b)) for a, b in zip(starts - start, ends[:taken] - start)]
                yield pa.RecordBatch.from_arrays(
                    [own.column("id").combine_chunks().take(pa.array(now)), pa.array(starts + bases[n]),
                     pa.array(places["n"][now]), pa.array([ids[a:b] for a, b in cuts], pa.binary())],
                    [id_column, "start", "n_tokens", "ids"])
                order, ends = order[taken:], ends[taken:]

    return routed.mapInArrow(read, f"{id_column} {kind}, start long, n_tokens long, ids binary")


def _by_shard(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    numbers = batch.column("shard").to_numpy()
    cuts = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1).tolist(), len(numbers)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield int(numbers[a]), batch.slice(a, b - a)
