"""Score texts for toxicity by their nearest labelled examples.

1. A bounded sample of labelled documents are the examples.  All their words
   form the vocabulary.  Words and beginnings of words (which carry a stem
   through its endings) that are clearly more frequent in toxic examples are
   telling: they weigh more.
2. Every document counts towards the document frequencies of these terms, so
   the TF-IDF weights describe the whole corpus.
3. The examples' TF-IDF vectors go into an inverted index cut into blocks of
   similar examples, with each common term's largest weight per block.  Lists of
   rarer terms are added up first; the largest weights then bound any cosine in a
   block.  A text reads its most promising blocks, and then only those whose bound
   reaches the least of the nearest found.
4. The neighbours vote, weighted by similarity.  Votes of the examples
   themselves, each without its own, calibrate votes to probabilities.

The index and the vocabulary are bounded by the number of examples and are the
only things sent to every task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import broadcast_if_small, stored

# Labelled documents used as examples, chosen by rank, not by chance.
MAX_EXAMPLES = 10_000
NEIGHBOURS = 15
THRESHOLD = 0.3
STEMS = (4, 5, 6)
# Least log odds of a telling term, at the low end of its confidence interval, and how much more it weighs.
LEAST_ODDS = 1.8
EMPHASIS = 4.0
BLOCK = 64
# Terms whose weights are kept for every example, and texts scored at once.
COMMON = 256
BATCH = 128
# Blocks that a text reads before it knows which it may skip.
FIRST_BLOCKS = 3
_WORD = re.compile(r"[^\W\d_]+")
_MEMO = 200_000


# Places of terms, how often each occurs, and the measure of the unknown words.
Counts = tuple[np.ndarray, np.ndarray, float]


def _terms_of(word: str) -> list[str]:
    return [word, *(word[:k] + "*" for k in STEMS if len(word) >= k)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, toxic) to partial counts of texts per term: (term, bad, good)."""
    counts = Counter(), Counter()  # good, bad

    def rows() -> pa.RecordBatch:
        good, bad = counts
        terms = list(good | bad)
        columns = [pa.array(terms, pa.string()), pa.array([bad[t] for t in terms], pa.int64()), pa.array([good[t] for t in terms], pa.int64())]
        good.clear()
        bad.clear()
        return pa.RecordBatch.from_arrays(columns, ["term", "bad", "good"])

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            words = set(_WORD.findall((text.as_py() or "").lower()))
            counts[toxic > 0].update({t for w in words for t in _terms_of(w)})
            if len(counts[0]) + len(counts[1]) > _MEMO:
                yield rows()
    yield rows()


class Vocabulary(dict):
    """Counts the known terms of a text, and measures its unknown words.

    The dictionary remembers for every word its place; -1 if neither it nor a
    beginning is known; else, if it has known beginnings, -2 and less, naming an
    entry of ``stemmed`` (place or -1, places of the beginnings).

    Sent to tasks, it is built once by each Python process, which then goes on
    using what it remembers.
    """

    def __init__(self, terms: list[str]):
        super().__init__()
        self.terms = terms
        self.place = {t: i for i, t in enumerate(terms)}
        self.heads = {t[: STEMS[0]] for t in terms if t.endswith("*")}
        self.stemmed: list[tuple[int, list[int]]] = []

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.terms,)

    def __missing__(self, word: str) -> int:
        code = self.place.get(word, -1)
        if word[: STEMS[0]] in self.heads:
            stems = [self.place[t] for t in _terms_of(word)[1:] if t in self.place]
            if stems:
                self.stemmed.append((code, stems))
                code = -1 - len(self.stemmed)
        self[word] = code
        return code

    def _codes(self, words: Collection[str]) -> np.ndarray:
        if len(self) > _MEMO:
            self.clear()
            self.stemmed.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def distinct(self, text: str | None) -> np.ndarray:
        """Places of the known terms of a text."""
        codes = self._codes(set(_WORD.findall((text or "").lower())))
        found = [self.stemmed[-2 - code] for code in codes[codes < -1].tolist()]
        more = {stem for _, stems in found for stem in stems}
        more.update(place for place, _ in found if place >= 0)
        return np.concatenate([codes[codes >= 0], np.fromiter(more, np.int64, len(more))])

    def __call__(self, text: str | None) -> Counts:
        """Places and counts of the known terms, and the summed squares of the unknown words' term frequencies."""
        words = Counter(_WORD.findall((text or "").lower()))
        codes, counts = self._codes(words), np.fromiter(words.values(), np.int64, len(words))
        more: dict[int, int] = {}
        unknown = counts[codes == -1]
        alone = 0.0
        for code, n in zip(codes[codes < -1].tolist(), counts[codes < -1].tolist(), strict=True):
            place, stems = self.stemmed[-2 - code]
            if place >= 0:
                more[place] = n
            else:
                alone += (1 + log(n)) ** 2
            for stem in stems:
                more[stem] = more.get(stem, 0) + n
        known = codes >= 0
        places = np.concatenate([codes[known], np.fromiter(more, np.int64, len(more))])
        return places, np.concatenate([counts[known], np.fromiter(more.values(), np.int64, len(more))]), alone + float(((1 + np.log(unknown)) ** 2).sum())


def _similar_together(vectors: np.ndarray, size: int) -> np.ndarray:
    """An order of the rows in which each ``size`` neighbours are alike: halves along the direction of most variance, again and again."""
    rng, done, parts = np.random.default_rng(0), [], [np.arange(len(vectors))]
    while parts:
        part = parts.pop()
        if len(part) <= size:
            done.append(part)
            continue
        rows = vectors[part] - vectors[part].mean(axis=0)
        axis = rng.standard_normal(vectors.shape[1])
        for _ in range(8):
            axis = rows.T @ (rows @ axis)
            axis /= np.linalg.norm(axis) + 1e-30
        half = -(-len(part) // size) // 2 * size
        order = part[np.argsort(rows @ axis, kind="stable")]
        parts += [order[half:], order[:half]]
    return np.concatenate([np.zeros(0, np.int64), *done])


class BlockMaxIndex:
    """Exact nearest examples by cosine, from an inverted index with block maxima."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ids: np.ndarray, n_terms: int, common: int = COMMON):
        self.labels, self.ids = labels, ids
        self.blocks = -(-len(vectors) // BLOCK)
        self.read = self.seen = 0  # blocks read, and blocks there were to read
        owner = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(t) for t, _ in vectors])
        terms = np.concatenate([t for t, _ in vectors] or [np.zeros(0, np.int64)])
        weights = np.concatenate([w for _, w in vectors] or [np.zeros(0)])
        often = np.argsort(-np.bincount(terms, minlength=n_terms), kind="stable")[:common]
        self.column = np.full(n_terms, -1, np.int32)
        self.column[often] = np.arange(len(often))
        column = self.column[terms]
        table = np.zeros((len(vectors), len(often)))
        table[owner[column >= 0], column[column >= 0]] = weights[column >= 0]
        order = _similar_together(table, BLOCK)
        self.place = np.full(self.blocks * BLOCK, -1)  # examples by their place in the blocks
        self.place[: len(order)] = order
        self.at = np.argsort(order).astype(np.int32)
        self.common = np.zeros((self.blocks * BLOCK, len(often)))
        self.common[: len(order)] = table[order]
        self.common = self.common.reshape(self.blocks, BLOCK, len(often))
        self.most = self.common.max(1).T
        rare = column < 0
        del table, column  # arrays of all terms of all examples are large, so each goes when it is used up
        terms, owner, weights = terms[rare], self.at[owner[rare]], weights[rare]
        order = np.lexsort((owner, terms))
        self.owner = owner[order]
        del owner
        self.weight = weights[order]
        del weights
        self.first = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term, best first; ties to lower places."""
        return self.nearest_of_each([(terms, weights)], k)[0]

    def nearest_of_each(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int, skip: list[np.ndarray] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for several vectors at once, each without the examples to ``skip``."""
        if not self.blocks:
            return [(np.zeros(0, np.int64), np.zeros(0))] * len(vectors)
        size, width = len(vectors), self.blocks * BLOCK
        wanted, sums = np.zeros((size, self.common.shape[2])), np.empty((size, width))
        for i, (terms, weights) in enumerate(vectors):  # one text at a time, as the lists of its rarer terms are long
            column = self.column[terms]
            often, rare = column >= 0, column < 0
            wanted[i, column[often]] = weights[often]
            start = self.first[terms[rare]]
            n = self.first[terms[rare] + 1] - start
            at = np.repeat(start - np.cumsum(n) + n, n)
            at += np.arange(len(at))
            products = np.repeat(weights[rare], n)
            products *= self.weight[at]
            sums[i] = np.bincount(self.owner[at], products, width)
        for i, places in enumerate(skip or []):
            sums[i, self.at[places]] = -np.inf
        sums = sums.reshape(size, self.blocks, BLOCK)
        bounds = sums.max(2) + wanted @ self.most + 1e-9
        cosines = np.full(sums.shape, -np.inf)

        def read(needed: np.ndarray) -> None:
            self.read += int(needed.sum())
            for block in np.flatnonzero(needed.any(0)):
                rows = np.flatnonzero(needed[:, block])
                cosines[rows, block] = sums[rows, block] + wanted[rows] @ self.common[block].T

        first = np.zeros(bounds.shape, bool)
        np.put_along_axis(first, np.argsort(-bounds, axis=1)[:, :FIRST_BLOCKS], True, axis=1)
        read(first)
        best = np.take_along_axis(cosines, np.flatnonzero(first.ravel()).reshape(size, -1, 1) % self.blocks, axis=1).reshape(size, -1)
        least = np.maximum(np.partition(best, -k, axis=1)[:, -k], 0) if best.shape[1] >= k else np.zeros(size)
        read(~first & (bounds >= least[:, None]))
        self.seen += size * self.blocks

        found = []
        for values, low in zip(cosines.reshape(size, width), least - 1e-9, strict=True):
            near = np.flatnonzero((values >= low) & (values > 0))
            rounded, places = np.round(values[near], 9), self.place[near]
            best = np.lexsort((places, -rounded))[:k]
            found.append((places[best], rounded[best]))
        return found


class Scorer:
    """Weighted votes of the nearest examples."""

    def __init__(self, terms: list[str], idf: np.ndarray, rarest: float, examples: pa.Table):
        """``examples``: doc_id, toxic, and the places and counts of its terms, by doc_id."""
        self.idf, self.rarest = idf, rarest
        labels, ids = examples["toxic"].to_numpy().astype(np.float64), examples["doc_id"].to_numpy()
        sizes = pc.list_value_length(examples["terms"]).to_numpy()
        places = pc.list_flatten(examples["terms"]).to_numpy()
        weights = np.log(pc.list_flatten(examples["counts"]).to_numpy())
        weights += 1
        weights *= idf[places]
        del examples
        owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        weights /= np.sqrt(np.bincount(owner, weights**2, len(sizes)))[owner]
        del owner
        self.prior = (labels.sum() + 0.5) / (len(labels) + 1)
        self.silent = (labels[sizes == 0].sum() + 0.5 * self.prior) / ((sizes == 0).sum() + 0.5)
        cuts = np.cumsum(sizes[sizes > 0])[:-1]
        vectors = list(zip(np.split(places, cuts), np.split(weights, cuts), strict=True)) if len(places) else []
        self.index = BlockMaxIndex(vectors, labels[sizes > 0], ids[sizes > 0], len(terms))

    def vector(self, terms: np.ndarray, counts: np.ndarray, unknown: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a text, scaled by the length that its unknown words add to."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / np.sqrt((weights**2).sum() + unknown * self.rarest**2)

    def votes(self, texts: list[Counts], own: list[int] | None = None) -> list[tuple[float | None, list[int]]]:
        """The vote on each text, by its counts, and the ids of its nearest examples; no vote without a known term.

        ``own`` names the example that each text is, which then has no say.
        """
        voted: list[tuple[float | None, list[int]]] = [(None, [])] * len(texts)
        known = [i for i, (terms, _, _) in enumerate(texts) if len(terms)]
        ids, labels = self.index.ids, self.index.labels
        for at in range(0, len(known), BATCH):
            part = known[at : at + BATCH]
            skip = [np.arange(*np.searchsorted(ids, [own[i], own[i] + 1])) for i in part] if own else None
            for i, (p, c) in zip(part, self.index.nearest_of_each([self.vector(*texts[i]) for i in part], NEIGHBOURS, skip), strict=True):
                voted[i] = float(((c * labels[p]).sum() + self.prior * 0.1) / (c.sum() + 0.1)), ids[p[:3]].tolist()
        return voted


def _rising_means(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: label means over ranges of votes, merged until they rise."""
    groups: list[list[float]] = []  # sum of votes, sum of labels, size
    for v, y in zip(*(a[np.argsort(votes, kind="stable")] for a in (votes, labels)), strict=True):
        groups.append([v, y, 1.0])
        while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last, strict=True)]
    table = np.array(groups).reshape(-1, 3)
    return table[:, 0] / table[:, 2], (table[:, 1] + 0.01) / (table[:, 2] + 0.02)


def _examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents whose hashed ids come first, up to the limit."""
    once = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    return stored(documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id"), "toxicity-examples")


def _vocabulary(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """All words of the examples and the telling beginnings of words, sorted, and which of them are telling."""
    n = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = examples.select("text", "toxic").mapInArrow(_count_terms, "term string, bad long, good long").groupBy("term")
    a, b = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(a / (n.get(1, 0) + 1)) - F.log(b / (n.get(0, 0) + 1)) - 2 * F.sqrt(1 / a + 1 / b)
    told = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).withColumn("telling", odds > LEAST_ODDS)
    table = told.where(F.col("telling") | ~F.col("term").endswith("*")).select("term", "telling").toArrow().sort_by("term")
    return table["term"].to_pylist(), table["telling"].to_numpy().astype(bool)


def _frequencies(documents: DataFrame, shared: Broadcast, size: int) -> tuple[np.ndarray, float]:
    """IDF of the ``size`` terms of a shared vocabulary over all documents, and that of a word found in one; each task sends one row per term at most."""

    def count(batches):
        find, n = shared.value, 0
        seen = np.zeros(len(find.terms) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[find.distinct(text.as_py())] += 1
                n += 1
        seen[-1] = n
        places = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(seen[places])], ["term", "n"])

    found = np.zeros(size + 1)
    table = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found[table["term"].to_numpy()] = table["n"].to_numpy()
    return np.log((found[-1] + 1) / (found[:-1] + 0.5)) + 1e-3, float(np.log((found[-1] + 1) / 1.5)) + 1e-3


def toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Score every text; one row per input row.

    ``documents`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1);
    other columns are not read, and doc_id only finds the examples' texts.
    Rows are named by ``id_col``, an integer column.
    Returns ``id_col, score, evidence``: the probability that the text is toxic
    and the ids of up to three nearest examples.  A text that shares no word
    with any example, a NULL or an empty one among them, gets the share of
    toxic ones among examples without words.  NULL labels are ignored; of several labels
    of one document the highest counts.  Without labels all scores are 0.5.
    """
    examples = _examples(documents, labels)
    terms, telling = _vocabulary(examples)
    spark = documents.sparkSession
    words = spark.sparkContext.broadcast(Vocabulary(terms))

    def known(batches):
        find = words.value
        for batch in batches:
            counts = [find(t.as_py()) for t in batch.column(2)]
            orders = [np.argsort(terms) for terms, _, _ in counts]
            columns = [pa.array([row[k][order].astype(np.int32) for row, order in zip(counts, orders, strict=True)], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(1), *columns], ["doc_id", "toxic", "terms", "counts"])

    # Bounded by MAX_EXAMPLES, like the votes on them below.
    table = examples.select("doc_id", "toxic", "text").mapInArrow(known, "doc_id long, toxic int, terms array<int>, counts array<int>").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    idf, rarest = _frequencies(documents, words, len(terms))
    scorer = Scorer(terms, np.where(telling, EMPHASIS, 1.0) * idf, rarest, table)
    silent = float(scorer.silent)
    shared = spark.sparkContext.broadcast(scorer)  # asking it for its value here would load a second copy
    del scorer, table

    def vote(batches):
        find = words.value
        for batch in batches:
            counts = [(*find(t.as_py())[:2], 0.0) for t in batch.column(2)]
            votes = [v for v, _ in shared.value.votes(counts, batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.float64()), batch.column(1)], ["vote", "toxic"])

    votes = examples.select("doc_id", "toxic", "text").mapInArrow(vote, "vote double, toxic int").where("vote is not null").toArrow()
    steps, values = _rising_means(votes["vote"].to_numpy(), votes["toxic"].to_numpy().astype(np.float64))

    def score(batches):
        find = words.value
        for batch in batches:
            voted = [v for at in range(0, batch.num_rows, BATCH) for v in shared.value.votes([find(t.as_py()) for t in batch.column(1).slice(at, BATCH)])]
            scores = [silent if v is None else float(np.interp(v, steps, values)) if len(steps) else v for v, _ in voted]
            columns = [pa.array(scores, pa.float64()), pa.array([e for _, e in voted], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *columns], ["doc_id", "score", "evidence"])

    rows = documents.select(F.col(id_col).cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, score double, evidence array<long>").withColumnRenamed("doc_id", id_col)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's labels are kept for measuring: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def remove_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents whose score reaches the threshold; all columns stay."""
    keyed = documents.withColumn("_key", F.xxhash64("text"))
    bad = toxicity(keyed, labels, "_key").where(F.col("score") >= THRESHOLD).select("_key").distinct()
    return keyed.join(broadcast_if_small(stored(bad, "toxic-texts")), "_key", "left_anti").select(*documents.columns)


def toxicity_job(spark, folder: str) -> DataFrame:
    """Score every document in ``folder``, learning from the labels that are not held out."""
    documents, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity(documents, labels.where(~held_out()))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence"
    )
