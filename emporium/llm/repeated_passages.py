"""Find passages that come more than once in a corpus, and cut all but the first.

Two equal strings of ``length`` bytes pick the same seed: the one of their
``SEED``-byte strings with the least hash.  A text is therefore cut into pieces,
each holding all such strings that share a seed, and equal strings meet in pieces
with equal seeds.  Only pieces whose seed comes again are compared:

* pieces that are equal as a whole form a class, which its first member stands for;
* the first members of different classes enter an enhanced suffix array.  A stack
  scan over its common prefixes walks the tree of prefix intervals from the longest
  to the shortest; an interval whose members differ in the byte before them is a
  maximal repeat and is put out with all its places.

Hashes, not texts, are shuffled to find equal seeds, and copies within a batch of
documents are put into classes before that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.hashing import mix
from emporium.llm.storage import broadcast_if_small, stored

LENGTH = 100
SEED = 48
# Bytes of text hashed at once; a longer text is handled alone.
_SLICE = 1 << 20
# Bytes of pieces in one suffix array, and pieces of one seed beyond which their strings are compared one by one.
ARRAY_BYTES = 1 << 20
SEED_PIECES = 5_000
_BASE = 0x9E3779B97F4A7C13
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Hashes:
    """Hashes of any substring of some bytes, from running sums."""

    powers: dict[int, np.ndarray] = {}

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data] * self._powers(_BASE, n), out=self.sums[1:])
        self.down = self._powers(pow(_BASE, -1, 1 << 64), n)

    @classmethod
    def _powers(cls, base: int, n: int) -> np.ndarray:
        if len(cls.powers.get(base, ())) < n:
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            cls.powers[base] = np.cumprod(steps, dtype=np.uint64)
        return cls.powers[base][:n]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if span < width else values


def cut_pieces(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Seed hash, whole hash, text number, start in its text and size of every piece.

    ``bounds`` are the places where the texts in ``data`` start, and the end of the last.
    """
    starts = np.arange(len(data) - length + 1)
    text = np.searchsorted(bounds, starts, "right") - 1
    inside = starts + length <= bounds[text + 1]
    if not inside.any():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes, places = _Hashes(data), np.arange(len(data) - SEED + 1)
    seeds = hashes(places, places + SEED)
    bits = np.uint64(len(data).bit_length())
    # Low bits tell the place, so that the first of equal hashes wins.
    chosen = _least((seeds >> bits << bits) | places.astype(np.uint64), length - SEED + 1)
    chosen = (chosen & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[inside]
    starts, text = starts[inside], text[inside]
    edge = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1], [True])))
    first, last = starts[edge[:-1]], starts[edge[1:] - 1] + length
    text = text[edge[:-1]]
    return seeds[chosen[edge[:-1]]].view(np.int64), hashes(first, last).view(np.int64), text, first - bounds[text], last - first


def merged(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unite spans of one document that overlap or touch."""
    if not len(doc):
        return doc, start, size
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + size)[order]
    new_doc = np.concatenate(([True], doc[1:] != doc[:-1]))
    # Ends so far within a document: shifting each document beyond the one before keeps them apart.
    shift = np.cumsum(new_doc) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.concatenate(([True], (start + shift)[1:] > reach[:-1])) | new_doc)
    last = np.concatenate((first[1:], [len(doc)])) - 1
    return doc[first], start[first], reach[last] - shift[last] - start[first]


def _pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            texts = batch.column(1).cast(pa.large_binary())
            _, places, content = texts.buffers()
            bounds = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            every = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
            found, at = [], 0
            while at < len(ids):
                to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SLICE, "right")) - 1)
                data = every[bounds[at] : bounds[to]]
                if len(data) >= length:
                    seed, whole, text, start, size = cut_pieces(data, bounds[at : to + 1] - bounds[at], length)
                    found.append((seed, whole, ids[at + text], start, size))
                at = to
            if not found:
                continue
            seed, whole, doc, start, size = (np.concatenate(c) for c in zip(*found, strict=True))
            # Later members of a class need not be compared any more.
            order = np.lexsort((start, doc, whole, seed))
            seed, whole, doc, start, size = (c[order] for c in (seed, whole, doc, start, size))
            head = np.concatenate(([True], (seed[1:] != seed[:-1]) | (whole[1:] != whole[:-1])))
            again = ~head
            head_at = np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))
            later = again & ((doc != doc[head_at]) | (start != start[head_at]))
            spans = merged(doc[later], start[later], size[later])
            apart = mix((spans[0] * 1_000_003 + spans[1]).view(np.uint64)).view(np.int64)
            # A span that is known to repeat shows it by equal hashes, which spares a column.
            columns = [np.concatenate(c) for c in zip((seed[head], whole[head], doc[head], start[head], size[head]), (apart, apart, *spans), strict=True)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["seed", "whole", "doc_id", "start", "size"])

    return run


def repeat_groups(texts: list[bytes], places: list[tuple], length: int) -> Iterator[tuple[int, list[tuple]]]:
    """Maximal repeats of at least ``length`` bytes, each with all places where it stands.

    ``places`` tells the place of each text as (document, start).  Yields each
    repeat's length and places, the first place first.  Where members of a longer
    repeat are among them, its first place stands for them all.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    counts = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    shift = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (ends - sizes)[text] + shift
    left = ends[text] - start  # bytes to the end of the text
    width = int(sizes.max())
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[start]
    suffixes[np.arange(width) >= left[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")

    suffixes, left = suffixes[order], left[order]
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    del suffixes, differ
    before = [byte if known else None for byte, known in zip(data[start - 1][order].tolist(), (shift > 0)[order].tolist(), strict=True)]
    text, shift = text[order].tolist(), shift[order].tolist()

    def place(i: int) -> tuple:
        doc, at = places[text[i]]
        return doc, at + shift[i]

    runs = np.flatnonzero(common >= length)
    if not len(runs):
        return
    cuts = np.flatnonzero(np.diff(runs) > 1)
    for a, b in zip(np.concatenate(([runs[0]], runs[cuts + 1])).tolist(), np.concatenate((runs[cuts], [runs[-1]])).tolist(), strict=True):
        # An interval: its common prefix, the byte before its members (None if they differ), first places of its parts.
        stack: list[list] = []
        for i in range(a, b + 2):
            depth = int(common[i]) if i <= b else 0
            byte, first = before[i], place(i)
            while stack and stack[-1][0] > depth:
                size, other, parts = stack.pop()
                byte = byte if byte == other else None
                parts = sorted([*parts, first])
                first = parts[0]
                if byte is None:
                    yield size, parts
            if stack and stack[-1][0] == depth:
                stack[-1][1] = byte if byte == stack[-1][1] else None
                stack[-1][2].append(first)
            elif depth:
                stack.append([depth, byte, [first]])


def _later_places(length: int):
    def run(table: pa.Table) -> pa.Table:
        places = list(zip(table["doc_id"].to_pylist(), table["start"].to_pylist(), strict=True))
        spans = [(*p, size) for size, found in repeat_groups(table["content"].to_pylist(), places, length) for p in found[1:] if p != found[0]]
        spans = np.array(spans, np.int64).reshape(-1, 3).T
        return pa.table(dict(zip(("doc_id", "start", "size"), merged(*spans), strict=True)))

    return run


def _string_by_string(pieces: DataFrame, length: int) -> DataFrame:
    """Later places of every string of ``length`` bytes, for seeds with very many pieces."""
    shift = F.explode(F.sequence(F.lit(0), F.col("size").cast("int") - length))
    strings = pieces.select("doc_id", "start", "content", shift.alias("shift"))
    strings = strings.select("doc_id", (F.col("start") + F.col("shift")).alias("start"), F.sha2(F.substring("content", F.col("shift") + 1, F.lit(length)), 256).alias("string"))
    nth = F.rank().over(Window.partitionBy("string").orderBy("doc_id", "start"))
    return strings.withColumn("nth", nth).where("nth > 1").select("doc_id", "start", F.lit(length).cast("long").alias("size"))


def _texts(documents: DataFrame) -> DataFrame:
    """Rows (id, text) of texts with an id.

    All joins read this same frame, so Spark shuffles the texts only once; a name
    of its own for the id keeps their plans equal.
    """
    return documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def later_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans ``doc_id, start, size`` (in bytes) that repeat an earlier place; they may overlap.

    Earlier is a smaller ``doc_id``, or the same and a smaller start.  Together
    the spans cover each string of ``length`` bytes that stands earlier too, and
    nothing else.
    """
    if length <= SEED:
        raise ValueError(f"length must be over {SEED}")
    texts = _texts(documents)
    found = texts.mapInArrow(_pieces(length), "seed long, whole long, doc_id long, start long, size long").repartition("seed")
    same_seed = Window.partitionBy("seed")
    found = found.withColumn("nth", F.rank().over(Window.partitionBy("seed", "whole").orderBy("doc_id", "start")))
    found = found.withColumn("differ", F.min("whole").over(same_seed) != F.max("whole").over(same_seed))
    found = found.select("seed", "doc_id", "start", "size", ((F.col("seed") == F.col("whole")) | (F.col("nth") > 1)).alias("known"), "differ").where("known or differ")
    found = stored(found, "pieces")

    compared = found.where("not known").select("seed", "doc_id", "start", "size")
    many = broadcast_if_small(compared.groupBy("seed").count().where(F.col("count") > SEED_PIECES).select("seed"))
    arrays = max(1, (compared.agg(F.sum("size")).first()[0] or 0) // ARRAY_BYTES)

    def with_content(pieces: DataFrame) -> DataFrame:
        content = F.substring("text", F.col("start").cast("int") + 1, F.col("size").cast("int"))
        return texts.join(broadcast_if_small(pieces, 64), F.col("id") == F.col("doc_id")).select("seed", "doc_id", "start", "size", content.alias("content"))

    few = with_content(compared.join(many, "seed", "left_anti")).withColumn("array", F.pmod(F.xxhash64("seed"), F.lit(arrays)))
    spans = few.groupBy("array").applyInArrow(_later_places(length), "doc_id long, start long, size long")
    strings = _string_by_string(with_content(compared.join(many, "seed", "left_semi")), length)
    return found.where("known").select("doc_id", "start", "size").union(spans).union(strings)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data, kept, at, removed, count = text.as_py() or b"", hashlib.sha256(), 0, 0, 0
            if spans.is_valid:
                start, size = (spans.values.field(c).to_numpy() for c in ("start", "size"))
                _, start, size = merged(np.zeros(len(start), np.int64), start, size)
                for a, n in zip(start.tolist(), size.tolist(), strict=True):
                    kept.update(data[at:a])
                    at, removed, count = a + n, removed + n, count + 1
            kept.update(data[at:])
            rows.append((len(data), removed, count, kept.hexdigest()))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        kinds = [pa.int64()] * 3 + [pa.string()]
        columns = [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def cut_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove all but the first place of every string of ``length`` bytes or more that repeats.

    Texts are read as UTF-8 bytes and repeats never cross documents.  Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: the text's bytes, those
    removed, in how many runs, and the SHA-256 of the rest.  A NULL text is empty.
    ``doc_id`` names one text: rows that repeat it are cut alike, and rows without
    one are kept whole.  Other columns are not read.
    """
    spans = later_repeats(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    unnamed = documents.where("doc_id is null").select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    texts = _texts(documents).join(spans, F.col("id") == F.col("doc_id"), "left").drop("doc_id").unionByName(unnamed, allowMissingColumns=True)
    return texts.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def cut_repeats_job(spark, folder: str) -> DataFrame:
    """Cut repeated passages out of the documents in ``folder``."""
    return cut_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
