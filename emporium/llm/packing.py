"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised in place; only (document, piece, length) rows move on.
These are dealt evenly into groups, and each group is packed by the
sum-of-squares rule: of all gaps that an open sequence has, a piece takes the
one after which the squared counts of open sequences per gap sum to the least.
That keeps gaps of many sizes open, so that later pieces find an exact fit.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.storage import stored

LENGTH = 4096
END_ID = 1
# Pieces packed by one task.  Each task leaves a few sequences partly filled.
GROUP_PIECES = 50_000
# Words remembered before those that did not recur are forgotten.
_MEMO = 600_000
# Most documents that go to Python at once; Spark's usual 10,000 take over 100 MB on the way.
_ROWS = 1000
# Characters of text whose new words are tokenised together.
_TOGETHER = 1 << 20
# Marks that end a word, and letters whose case can be dropped one by one.
_MARKS = ".,;:!?"
_LETTERS = [chr(c) for c in range(ord("A"), 0x250) if chr(c).lower().isalpha()]


class WordTokens:
    """Token ids of a text as little-endian 32-bit integers, one word at a time.

    The tokenizer never joins text across ASCII white space, so the ids of a text
    are those of its words, and each distinct word is tokenised once.  If it also
    ignores case and cuts marks off words, a new word is put together from its
    plain form and the marks after it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memo: dict[bytes, bytes] = {}
        self.recurred: set[bytes] = set()  # words of the memo that were looked up again since it was last full
        given, plain = " ".join(c + m for c in _LETTERS for m in _MARKS), " ".join(f"{c.lower()} {m}" for c in _LETTERS for m in _MARKS)
        self.ignores_case_and_marks = self._ids(given) == self._ids(plain)

    def __call__(self, text: str) -> bytes:
        return next(self.each([text]))

    def each(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of several texts, whose new words are learnt together."""
        if len(self.memo) > _MEMO:
            self.memo, self.recurred = {w: self.memo[w] for w in self.recurred}, set()
        split, memo = [text.encode().split() for text in texts], self.memo
        new = self._unknown(set().union(*split))
        if new and self.ignores_case_and_marks:
            parts = {w: self._parts(w.decode()) for w in new}
            self._learn(self._unknown({p for both in parts.values() for p in both if p}))
            memo.update((w, memo[stem] + memo[marks] if marks else memo[stem]) for w, (stem, marks) in parts.items())
        else:
            self._learn(new)
        for words in split:
            yield b"".join(map(memo.__getitem__, words))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @staticmethod
    def _parts(word: str) -> tuple[bytes, bytes]:
        """A word's plain form and the marks after it."""
        stem = word.rstrip(_MARKS)
        plain = stem.lower()
        if stem.isalpha() and (stem.isascii() or plain.isalpha() and max(stem) <= _LETTERS[-1]):
            return plain.encode(), word[len(stem) :].encode()
        return word.encode(), b""  # may hold a special token, which has its case

    def _unknown(self, words: set[bytes]) -> list[bytes]:
        """The words that the memo does not hold; the others have recurred."""
        missing = words.difference(self.memo)
        self.recurred |= words.difference(missing)
        return list(missing)

    def _learn(self, words: list[bytes]) -> None:
        """Tokenise new words in one call, as each call is dear; offsets tell whose a token is."""
        if words:
            texts = [w.decode() for w in words]
            found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            ends = np.cumsum([0] + [len(t) + 1 for t in texts])
            starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
            cuts = (4 * np.searchsorted(starts, ends)).tolist()
            ids = np.array(found.ids, "<u4").tobytes()
            self.memo.update((w, ids[a:b]) for w, a, b in zip(words, cuts[:-1], cuts[1:], strict=True))


def word_tokens(path: str, kept: dict[str, WordTokens]) -> WordTokens:
    """The tokenizer in ``kept``, put there on first use."""
    if path not in kept:
        kept[path] = WordTokens(path)
    return kept[path]


@contextmanager
def small_batches(spark: SparkSession, rows: int = _ROWS) -> Iterator[None]:
    """Jobs that run meanwhile hand at most ``rows`` rows at a time to Python."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), rows) if int(usual) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def _together(texts: pa.Array) -> Iterator[list[str]]:
    """Cut a column into lists of about a million characters; NULLs are empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > _TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def _pieces(path: str, length: int, end_id: int, kept: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(path, kept.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, piece, start, size, crc = [], [], [], [], []
            found = (data for texts in _together(batch.column(1)) for data in tokens.each(texts))
            for doc_id, data in zip(batch.column(0).to_pylist(), found, strict=True):
                data += end
                for k, at in enumerate(range(0, len(data), 4 * length)):
                    part = data[at : at + 4 * length]
                    ids.append(doc_id)
                    piece.append(k)
                    start.append(at // 4)
                    size.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip((ids, piece, start, size, crc), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum-of-squares packing, longest first; returns each piece's sequence and offset."""
    open_ = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    held: list[list[int]] = [[] for _ in range(capacity + 1)]
    where, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        before, after = open_[size:capacity], open_[: capacity - size].copy()
        # Moving a sequence from gap g to g - size changes the sum by 2 (after - before + 1);
        # a full sequence is closed and no longer counts.
        change = 2 * (after - before + 1)
        if len(change):
            change[0] = 1 - 2 * before[0]
            change[before == 0] = np.iinfo(np.int64).max
            best = int(np.argmin(change))
        if len(change) and change[best] < np.iinfo(np.int64).max:
            gap = best + size
            sequence = held[gap].pop()
            open_[gap] -= 1
        else:  # nothing open has room
            gap, sequence = capacity, made
            made += 1
        where[i], offset[i] = sequence, capacity - gap
        if gap > size:
            held[gap - size].append(sequence)
            open_[gap - size] += 1
    return where, offset


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        where, offset = place(table["length"].to_numpy(), capacity)
        group = table["pack"].to_numpy().astype(np.int64)
        return table.drop(["pack"]).append_column("sequence_id", pa.array((group << 32) + where)).append_column("offset", pa.array(offset))

    return run


def pack_documents(documents: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Give every piece of every document a place in a sequence of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizers file that every executor can
    open; it defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.  A
    document is its ids and ``end_id``; only one longer than a sequence is cut.
    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A NULL or empty text is the end id alone, repeated rows are packed each,
    NULL ids stay NULL, and other columns are not read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    # One tokenizer per Python worker: its memo serves all tasks of this job there, and goes when the worker turns to another.
    kept = documents.sparkSession.sparkContext.broadcast({})
    with small_batches(documents.sparkSession):
        pieces = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(path, length, end_id, kept), schema), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES)
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(1, groups))))
    return dealt.groupBy("pack").applyInArrow(_pack(length), schema + ", sequence_id long, offset long")


def pack_documents_job(spark, folder: str) -> DataFrame:
    """Pack every document in ``folder``."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
