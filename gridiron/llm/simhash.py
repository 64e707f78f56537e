"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority of that bit over
the hashes of the document's word shingles. Documents whose fingerprints
differ in few bits are linked, and linked documents form components.

Candidates. If two fingerprints differ in at most ``radius`` = 3 bits, one of
their four 16-bit quarters is equal, and of the other 48 bits one of four
12-bit quarters is equal too. Each fingerprint therefore enters 16 cells of
28 equal bits each, and no link is missed.

Comparison within cells is bit-sliced. The fingerprints of many cells are
stored as 64 bit planes. Each fingerprint is compared with the one d places
further on, for all places at once: the planes are combined by exclusive or,
and carry-save counters add the differing bits up, one counter in each bit
position of three words. A block of planes is abandoned as soon as all its
distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.llm.components import components, labels
from gridiron.llm.files import stored

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEED = 42
_SHINGLES_AT_ONCE = 200_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: A-Z in lower case, words between white space,
    and XXH64 of every run of ``shingle`` words joined by blanks, repeats
    included. A shorter text is one shingle; a text without words gives 0."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle].tolist()] if len(words) > shingle else [0]
    stops = (ends[shingle - 1:] - 1).tolist() if len(words) > shingle else [len(joined)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        pieces = map(joined.__getitem__, map(slice, starts[at:at + _SHINGLES_AT_ONCE],
                                             stops[at:at + _SHINGLES_AT_ONCE]))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, pieces, repeat(_SEED))), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(starts))
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits in a bigint) of every document."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             schema.names)

    return source.mapInArrow(hashed, schema)


def _cells(value: Column) -> Column:
    """The 16 cells of a fingerprint: the number of the cell, then the equal
    bits. For each 16-bit quarter, the rest is cut into 12-bit quarters."""
    def bits(start: int, n: int) -> Column:
        return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << n) - 1).cast("long"))

    def rest(outer: int, inner: int) -> Column:
        """Bits 12*inner to 12*inner+11 of the 48 bits around quarter outer."""
        low, high, edge = 12 * inner, 12 * inner + 12, 16 * outer
        if high <= edge:
            return bits(low, 12)
        if low >= edge:
            return bits(low + 16, 12)
        return bits(low, edge - low) + F.shiftleft(bits(edge + 16, high - edge), edge - low)

    return F.array(*[
        F.lit((4 * a + b) << 28).cast("long") + F.shiftleft(bits(16 * a, 16), 12) + rest(a, b)
        for a in range(4) for b in range(4)])


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit plane p holds bit p of all values: an array of 64 rows of words."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)
    words = np.zeros((64, -(-len(values) // 64) * 8), np.uint8)
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    words[:, :packed.shape[1]] = packed
    return words.view("<u8")


def _shifted(planes: np.ndarray, d: int) -> np.ndarray:
    """The planes moved so that place i holds what was at i + d."""
    words, bits = divmod(d, 64)
    out = np.zeros_like(planes)
    out[:, :planes.shape[1] - words] = planes[:, words:]
    if bits:
        out >>= np.uint64(bits)
        out[:, :planes.shape[1] - words - 1] |= planes[:, words + 1:] << np.uint64(64 - bits)
    return out


def _close_places(planes: np.ndarray, d: int, alive: np.ndarray, radius: int) -> np.ndarray:
    """Places i, among those set in ``alive``, whose value differs from that
    at i + d in at most ``radius`` (up to 3) bits."""
    differ = planes ^ _shifted(planes, d)
    ones, twos, over = (np.zeros_like(differ[0]) for _ in range(3))
    for start in range(0, 64, 8):
        for plane in differ[start:start + 8]:
            carry = ones & plane
            ones ^= plane
            over |= twos & carry
            twos ^= carry
        if not (alive & ~over).any():
            return np.zeros(0, np.int64)
    if radius < 3:
        over |= (twos & ones, twos, twos | ones)[2 - radius]
    close = np.unpackbits((alive & ~over).view(np.uint8), bitorder="little")
    return np.flatnonzero(close)


def cell_links(cells: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values within ``radius`` bits of each other in the
    same cell, as few as connect them. ``cells`` is sorted."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    found_u, found_v = [], []
    low = 2
    while low <= sizes.max(initial=0):
        # Cells of similar size together, so that few places run idle.
        chosen = (sizes >= low) & (sizes < 2 * low)
        own = np.repeat(chosen, sizes)
        part, cell = np.ascontiguousarray(values[own]), np.repeat(np.arange(len(sizes)), sizes)[own]
        if len(part):
            planes, largest = _planes(part), int(sizes[chosen].max())
            u = v = np.zeros(0, np.int64)
            for d in range(1, largest):
                same = np.zeros(planes.shape[1] * 64, np.uint8)
                same[:len(cell) - d] = cell[d:] == cell[:-d]
                alive = np.packbits(same, bitorder="little").view("<u8")
                places = _close_places(planes, d, alive, radius)
                u, v = np.r_[u, places], np.r_[v, places + d]
                if len(u) > 4 * len(part) or d + 1 == largest:
                    root = labels(len(part), u, v)
                    u = np.flatnonzero(root != np.arange(len(part)))
                    v = root[u]
            found_u.append(part[u])
            found_v.append(part[v])
        low *= 2
    if not found_u:
        return values[:0], values[:0]
    return np.concatenate(found_u), np.concatenate(found_v)


def links(distinct: DataFrame, radius: int = 3, cell_rows: int = 2048) -> DataFrame:
    """Edges (u, v) between fingerprints that connect exactly those connected
    by differences of at most ``radius`` bits. ``distinct`` has each
    fingerprint once. A cell of more than ``cell_rows`` rows is dealt into
    parts, and each pair of parts is compared by a task of its own."""
    if not 0 <= radius <= 3:
        raise ValueError("the cells find differences of up to three bits")
    rows = distinct.select("fingerprint", F.explode(_cells(F.col("fingerprint"))).alias("cell"))
    crowded = (rows.groupBy("cell").count().where(F.col("count") > cell_rows)
               .select("cell", F.ceil(F.col("count") / cell_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != part),
        lambda other: F.least(other, part) * F.col("parts") + F.greatest(other, part)))
    dealt = (rows.join(crowded, "cell", "left")
             .select("fingerprint", "cell", F.explode(pairs).alias("pair")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False)
                                      for i in range(3)]))
                if sum(h.shape[1] for h in held) < 100_000:
                    continue
            if not held:
                break
            rows_now = np.concatenate(held, axis=1)
            change = np.flatnonzero((rows_now[:2, 1:] != rows_now[:2, :-1]).any(axis=0)) + 1
            # The last cell may go on in the next batch.
            cut = rows_now.shape[1] if batch is None else int(change[-1]) if len(change) else 0
            held = [rows_now[:, cut:]]
            number = np.zeros(cut, np.int64)
            number[change[change < cut]] = 1
            u, v = cell_links(np.cumsum(number), rows_now[2, :cut].view("<u8"), radius)
            yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))],
                                             ["u", "v"])

    return (dealt.select("cell", F.col("pair").cast("long").alias("pair"), "fingerprint")
            .repartition("cell", "pair").sortWithinPartitions("cell", "pair")
            .mapInArrow(compare, "u long, v long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id among all documents reachable by links.

    Null and empty texts have fingerprint 0, linked like any other. Repeated
    rows are kept. A null id belongs to the component of its text; the
    component of null ids alone is null. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    least = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "fingerprints")
    roots = components(links(least.select("fingerprint"), radius))
    linked = least.join(roots, least["fingerprint"] == roots["node"]).select("fingerprint", "root", "least")
    linked = stored(linked, "linked")
    groups = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = linked.join(groups, "root").select("fingerprint", "component_id")
    single = least.join(classes, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(single, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id")
