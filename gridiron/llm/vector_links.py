"""Near-duplicate vectors by navigable small-world graphs.

Vectors are dealt to shards. Each shard has a hierarchical graph: layer 0
links every vector to near ones in diverse directions, and each higher layer
does so for a small part of the layer below. Every vector is searched in every
shard, from the top layer down, with a beam of the best vectors seen.

Beams widen in two cases. A beam that holds links only may have missed some,
so it is made wider; past ``widest`` the vector is compared with the whole
shard. And every shard is audited once when it is built: for a sample of its
vectors, of a size that does not grow with the shard, the true links are
computed by comparing with all of it. As long as the share found of each one's
links is on average below ``recall``, the beam that searches of this shard
start with doubles. All links are verified by their cosine in double precision.
Vectors that are equal are one vector with copies.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm import files
from gridiron.llm.components import components, labels

_AT_ONCE = 512  # searches that advance together
_TASK_ROWS = 20_000  # vectors that one task searches in all shards, at most
_LEAST_TASKS = 24  # small tables are dealt more finely
_HELD_BYTES = 1 << 26  # vectors for which a task loads all shards once


def _select(near: np.ndarray, sims: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """For each row of candidates (-1: none), up to ``most`` links: from the
    most similar on, those nearer to the row's vector than to any link
    already taken; free places go to the most similar of the rest."""
    order = np.argsort(-sims, axis=1, kind="stable")
    near, sims = np.take_along_axis(near, order, 1), np.take_along_axis(sims, order, 1)
    found = vectors[near]
    between = np.matmul(found, found.transpose(0, 2, 1))
    taken = np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        nearer = np.where(taken, between[:, j], -np.inf).max(axis=1)
        taken[:, j] = (near[:, j] >= 0) & (sims[:, j] > nearer) & (taken.sum(axis=1) < most)
    rank = np.where(near < 0, 2, np.where(taken, 0, 1))
    order = np.argsort(rank, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, 1)


class Graph:
    """A hierarchical graph over unit vectors. Layer l has the first
    ``len(layers[l])`` vectors; each row holds a vector's links, -1 for none."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def of(cls, vectors: np.ndarray, links: int = 16, beam: int = 48) -> Graph:
        sizes = [len(vectors)]
        while sizes[-1] > _AT_ONCE:
            sizes.append(sizes[-1] // links)
        graph = cls(vectors, [])
        for size in reversed(sizes):
            most = 2 * links if size == sizes[0] else links
            layer = np.full((size, most), -1, np.int32)
            above, graph.layers = graph.layers, [layer, *graph.layers]
            done = 0
            while done < size:
                new = np.arange(done, min(size, done + max(1, min(done, _AT_ONCE)) if done else min(size, 256)))
                graph._insert(layer, new, done, beam, most, above)
                done = int(new[-1]) + 1
        return graph

    def _insert(self, layer, new, done, beam, most, above) -> None:
        own = self.vectors[new]
        among = own @ own.T
        np.fill_diagonal(among, -np.inf)
        k = min(len(new) - 1, beam)
        close = np.argpartition(-among, k - 1, axis=1)[:, :k] if k else np.zeros((len(new), 0), np.int64)
        near, sims = new[close], np.take_along_axis(among, close, 1)
        if done:
            start = self._descend(own, above)
            before, before_sims = self._beam(layer, own, np.where(start < done, start, 0), beam)
            near, sims = np.hstack([before, near]), np.hstack([before_sims, sims])
        if not near.shape[1]:
            return
        chosen = _select(near, sims, self.vectors, most)
        layer[new, :chosen.shape[1]] = chosen
        # The new vectors become links of those that they link to.
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        changed, first, n = np.unique(target, return_index=True, return_counts=True)
        for at in range(0, len(changed), _AT_ONCE):
            some, width = changed[at:at + _AT_ONCE], int(n[at:at + _AT_ONCE].max())
            place = first[at:at + _AT_ONCE, None] + np.arange(width)
            added = np.where(np.arange(width) < n[at:at + _AT_ONCE, None],
                             source[np.minimum(place, len(source) - 1)], -1)
            old = layer[some]
            added = np.where((added[:, :, None] == old[:, None, :]).any(axis=2), -1, added)
            both = np.hstack([old, added])
            sims = np.einsum("ad,amd->am", self.vectors[some], self.vectors[both])
            sims[both < 0] = -np.inf
            if both.shape[1] > 4 * most:
                best = np.argsort(-sims, axis=1)[:, :4 * most]
                both, sims = np.take_along_axis(both, best, 1), np.take_along_axis(sims, best, 1)
            layer[some] = _select(both, sims, self.vectors, most)[:, :most]

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        """The nearest vector found in the highest of ``layers`` and on down."""
        start = np.zeros(len(queries), np.int64)
        for layer in reversed(layers):
            start = self._beam(layer, queries, start, 8)[0][:, 0]
        return start

    def _beam(self, layer, queries, start, beam) -> tuple[np.ndarray, np.ndarray]:
        """The best vectors found for each query, most similar first."""
        near = np.full((len(queries), beam), -1, np.int64)
        sims = np.full((len(queries), beam), -np.inf, np.float32)
        open_ones = np.zeros((len(queries), beam), bool)
        near[:, 0], open_ones[:, 0] = start, True
        sims[:, 0] = np.einsum("ad,ad->a", queries, self.vectors[start])
        seen = np.zeros((len(queries), len(layer) + 1), bool)  # the last place is for -1
        active = np.arange(len(queries))
        seen[active, start] = True
        while len(active):
            place = np.argmax(open_ones[active], axis=1)  # rows are sorted
            going = open_ones[active, place]
            active, place = active[going], place[going]
            open_ones[active, place] = False
            found = layer[near[active, place]].astype(np.int64)
            fresh = ~seen[active[:, None], found] & (found >= 0)
            seen[active[:, None], found] = True
            sim = np.einsum("ad,amd->am", queries[active], self.vectors[found])
            sim[~fresh] = -np.inf
            every = np.hstack([sims[active], sim])
            order = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            sims[active] = np.take_along_axis(every, order, 1)
            near[active] = np.take_along_axis(np.hstack([near[active], np.where(fresh, found, -1)]), order, 1)
            open_ones[active] = np.take_along_axis(np.hstack([open_ones[active], fresh]), order, 1)
        return near, sims

    def _close(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) of at least that similarity, by comparing
        all, in blocks."""
        q, v = [], []
        step = max(1, 20_000_000 // max(len(self.vectors), 1))
        for at in range(0, len(queries), step):
            a, b = np.nonzero(queries[at:at + step] @ self.vectors.T >= least)
            q.append(a + at)
            v.append(b)
        return np.concatenate(q), np.concatenate(v)

    def audited_beam(self, least: float, beam: int = 32, widest: int = 512, recall: float = 0.99,
                     sample: int = 1024) -> int:
        """The beam with which searches find the share ``recall`` of links,
        measured on ``sample`` vectors; past ``widest``, all are compared."""
        own = self.vectors[np.linspace(0, len(self.vectors) - 1, min(sample, len(self.vectors))).astype(np.int64)]
        # Each vector finds itself, which says nothing about its links.
        true = np.bincount(self._close(own, least)[0], minlength=len(own)) - 1
        own, true = own[true > 0], true[true > 0]
        while len(own) and beam <= widest:
            found, _ = self.links(own, least, beam, widest)
            # Each search counts the same, however many links it has.
            shares = np.clip(np.bincount(found, minlength=len(own)) - 1, 0, true) / true
            if shares.mean() >= recall:
                break
            beam *= 2
        return beam

    def links(self, queries: np.ndarray, least: float, beam: int = 32,
              widest: int = 512) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) of at least the similarity ``least``."""
        out_q, out_v = [], []
        for at in range(0, len(queries), _AT_ONCE):
            some = queries[at:at + _AT_ONCE]
            start = self._descend(some, self.layers[1:])
            found_q, found_v = self._widening(some, start, least, beam, widest)
            out_q.append(found_q + at)
            out_v.append(found_v)
        return np.concatenate(out_q), np.concatenate(out_v)

    def _widening(self, queries, start, least, width, widest) -> tuple[np.ndarray, np.ndarray]:
        left, out_q, out_v = np.arange(len(queries)), [], []
        while len(left) and width <= widest:
            near, sims = self._beam(self.layers[0], queries[left], start[left], width)
            ready = ~(sims[:, -1] >= least)
            a, b = np.nonzero((sims >= least) & ready[:, None])
            out_q.append(left[a])
            out_v.append(near[a, b])
            left, width = left[~ready], 4 * width
        a, b = self._close(queries[left], least) if len(left) else (left, left)
        return np.concatenate([*out_q, left[a]]), np.concatenate([*out_v, b])


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors / (s := np.abs(vectors).max(axis=1, keepdims=True)),
                                    axis=1, keepdims=True) / s


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together up to ``_HELD_BYTES``."""
    parts = []
    for batch in batches:
        parts += [batch] if batch.num_rows else []
        if sum(b.nbytes for b in parts) >= _HELD_BYTES:
            yield pa.Table.from_batches(parts).combine_chunks()
            parts = []
    if parts:
        yield pa.Table.from_batches(parts).combine_chunks()


def near_duplicates(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    least: float = 0.95, shard_rows: int = 100_000, least_shards: int = 6,
                    recall: float = 0.99) -> DataFrame:
    """One row per vector: its id, ``n_links``, the number of other vectors of
    at least the cosine ``least``, ``component_id``, the smallest id reachable
    by links, and ``kept``, true where both ids are equal.

    Vectors that are null, empty or zero or have a null or non-finite
    component link with nothing. Vectors of different lengths never link; each
    length is searched on its own. Repeated rows are vectors of their own,
    linked like equal vectors. Ids are whole numbers; rows with a null id count
    as links of others, but have no component. Other columns are ignored.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"),
                        F.col(vector_column).cast("array<double>").alias("vector"))
    usable = (F.col("vector").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    number = F.xxhash64("vector")
    classes = files.stored(
        rows.where("vector is not null").groupBy("vector")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(number.alias("node"), "first", "copies", F.size("vector").alias("length"), "vector"), "vectors")
    sizes = classes.groupBy("length").count().collect()  # one row per length of vectors
    found = None
    for length, n in sizes:
        own = classes.where(F.col("length") == length)
        part = _links(own, least, max(least_shards, -(-n // shard_rows)),
                      max(-(-n // _TASK_ROWS), min(_LEAST_TASKS, -(-n // 500))), recall)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = files.stored(found, "links")
    roots = components(found.where("v is not null").select("u", "v"))
    counts = found.where("v is null").select(F.col("u").alias("node"), "n")
    grouped = files.stored(classes.select("node", "first", "copies").join(counts, "node")
                           .join(roots, "node", "left")
                           .withColumn("root", F.coalesce("root", "node")), "grouped")
    least_ids = grouped.groupBy("root").agg(F.min("first").alias("component"))
    by_class = grouped.join(least_ids, "root").select("node", (F.col("n") + F.col("copies") - 1).alias("n"),
                                                      "component")
    component = F.coalesce("component", "id")
    return (rows.withColumn("node", F.when(F.col("vector").isNotNull(), number)).join(by_class, "node", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))


def _links(classes: DataFrame, least: float, shards: int, tasks: int, recall: float) -> DataFrame:
    """For each class a row (u, null, n) with the copies of all classes it
    links to, and rows (u, v, null) of links that connect what is linked."""
    folder = files.new_folder(classes.sparkSession, "graphs")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        own = pa.Table.from_batches(parts).combine_chunks()
        unit = _unit(own.column("vector").chunk(0))
        graph = Graph.of(unit.astype(np.float32))
        task, data = TaskContext.get(), io.BytesIO()
        path = f"{folder}/{task.partitionId()}-{task.taskAttemptId()}.npz"
        np.savez(data, *graph.layers, unit=unit, node=own.column("node").to_numpy(),
                 copies=own.column("copies").to_numpy(), beam=graph.audited_beam(least - 1e-5, recall=recall))
        with files.create(path) as out:
            out.write(data.getbuffer())
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    def dealt(parts: int) -> DataFrame:
        return classes.select("node", "copies", "vector").repartitionById(
            parts, F.pmod(F.col("node"), F.lit(parts)).cast("int"))

    paths = [r[0] for r in files.stored(dealt(shards).mapInArrow(build, "path string"), "graphs").collect()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _held(batches):
            unit, node = _unit(held.column("vector").chunk(0)), held.column("node").to_numpy()
            n, edges = np.zeros(len(node), np.int64), np.zeros((2, 0), np.int64)
            for path in paths:
                with files.open_random(path) as source:
                    shard = np.load(io.BytesIO(source.read()))
                layers = [shard[f"arr_{i}"] for i in range(len(shard.files) - 4)]
                graph, their, copies = Graph(shard["unit"].astype(np.float32), layers), shard["node"], shard["copies"]
                q, v = graph.links(unit.astype(np.float32), least - 1e-5, int(shard["beam"]))
                exact = np.zeros(len(q), bool)
                for at in range(0, len(q), 100_000):
                    s = slice(at, at + 100_000)
                    exact[s] = np.einsum("ad,ad->a", unit[q[s]], shard["unit"][v[s]]) >= least
                exact &= node[q] != their[v]
                q, v = q[exact], v[exact]
                n += np.bincount(q, copies[v], len(n)).astype(np.int64)
                # Keep as many links as connect what is linked so far.
                pairs = np.hstack([edges, np.stack([node[q], their[v]])])
                names, places = np.unique(pairs, return_inverse=True)
                root = labels(len(names), *places.reshape(2, -1))
                far = np.flatnonzero(root != np.arange(len(names)))
                edges = np.stack([names[far], names[root[far]]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[node, edges[0]]), pa.array([None] * len(node) + edges[1].tolist(), pa.int64()),
                 pa.array(n.tolist() + [None] * edges.shape[1], pa.int64())], ["u", "v", "n"])

    return dealt(tasks).select("node", "vector").mapInArrow(search, "u long, v long, n long")
