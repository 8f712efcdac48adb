"""Sampled SentencePiece encodings without repeats, and their decoding.

The pieces of a SentencePiece model span a lattice over a text: an edge for
every piece that occurs, and one for every single byte.  Perturbing the log
probability of each path with Gumbel noise and taking the k highest gives k
different segmentations, drawn without replacement.  They are found by a
best-first search that never lists the paths:

* the best path of the whole lattice is an ordinary sample, drawn edge by edge
  from the edges' posterior probabilities;
* all paths that leave it at a given edge form one open subtree.  Its best
  perturbed value is a Gumbel variable of the subtree's mass, cut off at the
  value of the path it leaves;
* the next segmentation is the sample from the open subtree with the highest
  value, which in turn opens subtrees of its own.

No piece has a space after another character, so the lattice falls apart into
units: a word with the spaces before it.  A long run without spaces is cut only
where no piece that occurs there reaches across, which leaves its lattice whole.
The posteriors of each different unit are computed once for a slice of rows.
All draws follow from the row's key.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripforge.llm.text_bytes import SubstringHash, byte_view, mix, slices

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
#: Units longer than this many bytes are searched for places to cut them.
UNIT_BYTES = 48
#: Bytes of text whose lattices are held at once; each takes several hundred bytes of memory.
SLICE = 1 << 18
SPACE, NEWLINE = 0x20, 0x0A


class Vocabulary:
    """Pieces as bytes, their log probabilities, and a trie to find them.

    A merge-ordered model has ranks, not probabilities: a piece of rank r counts
    in proportion to 1 / (r + 10), a single byte like the rarest piece.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes, self.single, pieces = {}, np.zeros(256, np.int64), {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
                self.single[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                raw = piece.replace("▁", " ").encode()
                if SPACE not in raw.lstrip(b" ") and (NEWLINE not in raw or len(raw) == 1):
                    self.bytes[i], pieces[raw] = raw, -model.get_score(i)
        weights = {raw: 1 / (rank + 10) for raw, rank in pieces.items()}
        rare = min(weights.values())
        total = np.log(sum(weights.values()) + 256 * rare)
        self.byte_score = float(np.log(rare) - total)
        ids = {raw: i for i, raw in self.bytes.items() if raw in pieces and self.single[raw[0]] != i}
        nodes, self.piece, self.score, edges = {b"": 0}, [-1], [0.0], []
        for raw in sorted(pieces):
            for n in range(1, len(raw) + 1):
                if raw[:n] not in nodes:
                    nodes[raw[:n]] = len(nodes)
                    edges.append((nodes[raw[: n - 1]] << 8 | raw[n - 1], nodes[raw[:n]]))
                    self.piece.append(ids.get(raw[:n], -1))
                    self.score.append(float(np.log(weights[raw[:n]]) - total) if raw[:n] in weights else 0.0)
        edges.sort()
        self.keys, self.next = (np.array(x, dtype=np.int64) for x in zip(*edges))
        self.piece, self.score = np.array(self.piece), np.array(self.score)

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The trie nodes after one more byte each, -1 where there is none."""
        keys = nodes << 8 | data
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.next[at], -1)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """The places inside ``data`` that no piece occurring in it reaches across."""
        place = np.arange(len(data))
        reach, live, nodes, length = place + 1, place, np.zeros(len(data), np.int64), 0
        while len(live):
            nodes = self.step(nodes, data[live + length].astype(np.int64))
            length += 1
            live, nodes = live[nodes >= 0], nodes[nodes >= 0]
            found = live[self.piece[nodes] >= 0]
            reach[found] = found + length
            more = live + length < len(data)
            live, nodes = live[more], nodes[more]
        return np.flatnonzero(np.maximum.accumulate(reach)[:-1] <= place[1:]) + 1


class Lattice:
    """Edges of the units that start at ``starts`` in ``data``, with posterior probabilities.

    Places are counted through all units; ``first[p]`` to ``first[p + 1]`` are
    the edges that leave place p, ``ceiling`` their running posterior plus p.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: Vocabulary):
        sizes = ends - starts
        self.start = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum())
        at = place - np.repeat(self.start - starts, sizes)
        left = np.repeat(ends, sizes) - at
        found = [(place, np.ones(len(place), np.int64), words.single[data[at]], np.full(len(place), words.byte_score))]
        live, nodes, length = place, np.zeros(len(place), np.int64), 0
        while len(live):
            nodes = words.step(nodes, data[at[live] + length].astype(np.int64))
            length += 1
            live, nodes = live[nodes >= 0], nodes[nodes >= 0]
            hit = words.piece[nodes] >= 0
            found.append((live[hit], np.full(hit.sum(), length), words.piece[nodes[hit]], words.score[nodes[hit]]))
            more = left[live] > length
            live, nodes = live[more], nodes[more]
        source, self.length, self.piece, score = (np.concatenate(x) for x in zip(*reversed(found)))
        order = np.argsort(source, kind="stable")
        source, self.length, self.piece, score = source[order], self.length[order], self.piece[order], score[order]
        self.first = np.searchsorted(source, np.arange(len(place) + 1))
        self.left = left

        # From the end of the units to their start, all units at once.
        after = np.zeros(len(place) + 1)
        by_left = np.argsort(left, kind="stable")
        cuts = np.searchsorted(left[by_left], np.arange(1, (left.max() if len(left) else 0) + 2))
        degree = np.diff(self.first)
        ends_unit = self.length == left[source]
        for a, b in zip(cuts[:-1], cuts[1:]):
            here = by_left[a:b]
            if len(here):
                n = degree[here]
                begin = np.cumsum(n) - n
                edges = np.repeat(self.first[here] - begin, n) + np.arange(n.sum())
                ahead = np.where(ends_unit[edges], 0.0, after[np.minimum(source[edges] + self.length[edges], len(place))])
                after[here] = np.logaddexp.reduceat(score[edges] + ahead, begin)
        ahead = np.where(ends_unit, 0.0, after[np.minimum(source + self.length, len(place))])
        self.chance = np.exp(score + ahead - after[source])
        running = np.cumsum(self.chance)
        base = np.concatenate(([0.0], running))[self.first[:-1]]
        self.ceiling = source + np.minimum(running - base[source], 1.0)
        self.ceiling[self.first[1:] - 1] = np.arange(1, len(place) + 1) + 1.0

    def draw(self, places: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An edge that leaves each place, by its posterior."""
        edge, level = self.first[places], places + chance
        live = np.flatnonzero(self.ceiling[edge] <= level)
        while len(live):  # long pieces come first and are mostly it
            edge[live] += 1
            live = live[self.ceiling[edge[live]] <= level[live]]
        return edge


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((mix(seed) >> np.uint64(12)).astype(np.float64) + 0.5) / float(1 << 52)


def _walk(lattice: Lattice, units: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample a path through each unit: all edges in order, and the bounds of the units in them."""
    live, places, steps, count = np.arange(len(units)), lattice.start[units], [], np.zeros(len(units), np.int64)
    while len(live):
        edges = lattice.draw(places, _uniform(seed[live] + np.uint64(len(steps) + 1)))
        steps.append((live, edges))
        count[live] += 1
        more = lattice.length[edges] < lattice.left[places]
        live, places = live[more], (places + lattice.length[edges])[more]
    bounds = np.concatenate(([0], np.cumsum(count)))
    out = np.zeros(bounds[-1], np.int64)
    for k, (live, edges) in enumerate(steps):
        out[bounds[live] + k] = edges
    return out, bounds


def _sample_row(lattice: Lattice, source: np.ndarray, walks: list, a: int, b: int, k: int, rng: np.random.Generator):
    """The ``k`` best perturbed paths through units ``a`` to ``b``: (edges, log probability, perturbed value), and the next value."""
    heap, out = [], []

    def opened(path: np.ndarray, logs: np.ndarray, value: float, since: int, barred: frozenset) -> None:
        """Keep the subtrees that leave ``path`` at each edge from ``since`` on, best first."""
        chance = lattice.chance[path[since:]].copy()
        if barred:
            chance[0] = min(1.0, chance[0] + lattice.chance[list(barred)].sum())
        with np.errstate(divide="ignore", over="ignore"):
            mass = np.concatenate(([0.0], np.cumsum(logs)))[since:-1] + np.log1p(-np.where(chance > 1 - 1e-12, 1.0, chance))
            best = mass - np.log(np.exp(mass - value) - np.log(rng.random(len(mass))))
        best[~np.isfinite(mass)] = -np.inf
        for i in np.argsort(-best)[: k + 1].tolist():  # k more are enough
            if best[i] > -np.inf:
                heapq.heappush(heap, (-best[i], since + i, len(out), barred if i == 0 else frozenset()))

    edges, bounds = walks[0]
    path = edges[bounds[a]: bounds[b]]
    logs = np.log(lattice.chance[path])
    value = float(-np.log(-np.log(rng.random())))
    since, barred = 0, frozenset()
    while True:
        opened(path, logs, value, since, barred)
        out.append((path, float(logs.sum()), value))
        if len(out) == k or not heap:
            return out, -heap[0][0] if heap else -np.inf
        value, since, parent, barred = heapq.heappop(heap)
        value, old = -value, out[parent][0]
        barred = barred | {int(old[since])}
        place = int(source[old[since]])
        options = [e for e in range(lattice.first[place], lattice.first[place + 1]) if e not in barred]
        weights = np.cumsum(lattice.chance[options])
        new = [options[min(int(np.searchsorted(weights, rng.random() * weights[-1])), len(options) - 1)]]
        while lattice.length[new[-1]] < lattice.left[place]:
            place += int(lattice.length[new[-1]])
            new.append(int(lattice.draw(np.array([place]), np.array([rng.random()]))[0]))
        # The units that follow come from this sample's own walk.
        edges, bounds = walks[len(out)]
        unit = a + 1 + int((lattice.length[old[:since]] == lattice.left[source[old[:since]]]).sum())
        path = np.concatenate((old[:since], new, edges[bounds[unit]: bounds[b]]))
        logs = np.log(lattice.chance[path])


def _encode(words, samples: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = words.value
        for batch in slices(batches, "text", SLICE):
            text, offsets = byte_view(batch.column("text"))
            rows = np.arange(len(batch))
            data = np.insert(text, offsets[:-1], SPACE)  # a space before every text
            offsets = offsets + np.arange(len(offsets))
            begins = data == SPACE
            begins[1:] &= data[:-1] != SPACE
            begins |= data == NEWLINE
            begins[1:] |= data[:-1] == NEWLINE
            begins[offsets[:-1]] = True
            starts = np.flatnonzero(begins)
            long = np.flatnonzero(np.diff(np.append(starts, len(data))) > UNIT_BYTES)
            for a, b in zip(starts[long].tolist(), np.append(starts[1:], len(data))[long].tolist()):
                begins[a + vocabulary.cuts(data[a:b])] = True
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], len(data))
            _, chosen, units = np.unique(SubstringHash(data)(starts, ends), return_index=True, return_inverse=True)
            lattice = Lattice(data, starts[chosen], ends[chosen], vocabulary)
            source = np.repeat(np.arange(len(lattice.left)), np.diff(lattice.first))
            bounds = np.searchsorted(starts, offsets)
            keys = mix(np.array([hash(k) if k is not None else 0 for k in batch.column("key").to_pylist()], dtype=np.int64).view(np.uint64))
            seeds = mix(np.repeat(keys, np.diff(bounds)) + (starts - np.repeat(offsets[:-1], np.diff(bounds))).astype(np.uint64))
            walks = [_walk(lattice, units, mix(seeds + np.uint64(s << 8))) for s in range(samples)]
            missing = batch.column("text").is_null().to_pylist()
            of, rank, pieces, logs, shares = [], [], [], [], []
            for i in rows.tolist():
                if missing[i]:
                    found, limit = [(None, None, None)], 0.0
                else:
                    found, limit = _sample_row(lattice, source, walks, bounds[i], bounds[i + 1], samples, np.random.Generator(np.random.SFC64(int(keys[i]))))
                for n, (path, log, _) in enumerate(found):
                    of.append(i)
                    rank.append(n + 1)
                    pieces.append(None if path is None else lattice.piece[path].astype(np.int32))
                    logs.append(log)
                    # log(1 - exp(-exp(x))) is x to double precision for small x.
                    x = None if path is None else log - limit
                    shares.append(x if x is None or x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 700.0))))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(of)), pa.array(rank, pa.int32()), pa.array(pieces, pa.list_(pa.int32())),
                 pa.array(logs, pa.float64()), pa.array(shares, pa.float64())],
                ["key", "sample", "pieces", "log_probability", "log_inclusion"])
    return run


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def sample_encodings(docs: DataFrame, samples: int = SAMPLES, model: str | None = None) -> DataFrame:
    """Up to ``samples`` different segmentations of every row of ``docs`` (``key``, a long, and ``text``).

    ``model`` is the path of a SentencePiece model on the driver, by default the
    one in the folder that TOKENIZER_DIR names.  Returns ``key``, ``sample``
    (from 1, by falling perturbed value), ``pieces``, ``log_probability`` and
    ``log_inclusion``, the logarithm of the chance to be among the samples
    given the first value that is not.  The same key and text always give the
    same result; repeated rows give equal ones.  An empty text is a single
    space piece, a null text gives one row with null pieces.
    """
    words = docs.sparkSession.sparkContext.broadcast(Vocabulary(_model_path(model)))
    return docs.select(F.col("key").cast("long").alias("key"), F.col("text").cast("string").alias("text")).mapInArrow(
        _encode(words, samples), "key long, sample int, pieces array<int>, log_probability double, log_inclusion double")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with a column ``text`` that its column ``pieces`` stands for; null stays null."""
    words = encoded.sparkSession.sparkContext.broadcast(Vocabulary(_model_path(model)).bytes)
    encoded = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (None if x is None else b"".join(map(words.value.__getitem__, x))[1:].decode() for x in batch.column("pieces").to_pylist())
            yield batch.append_column("text", pa.array(rows, pa.string()))
    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("text", StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled encodings of every document."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Sampled encodings of ``docs`` (``doc_id`` and ``text``)."""
    return sample_encodings(docs.select(F.col("doc_id").alias("key"), "text")).withColumnRenamed("key", "doc_id")
