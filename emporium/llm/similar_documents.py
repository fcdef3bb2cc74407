"""Near-duplicate documents: an exact n-gram Jaccard self-join through prefix trees.

Each text is the set of its distinct five-word shingles.  Two texts are linked
when their Jaccard similarity reaches the threshold, and documents reachable
through links form one component.

1. Texts with equal sets are folded into one set, keyed by its hash.
2. Shingles are ordered globally, rarest first.  Similar sets must share one
   of the first few shingles of that order, so only those are compared.  To
   count few shingles, a first cut keeps the smallest hashes of each set: of
   these, similar sets must share many (see ``_cuts``).
3. Sets that share such a shingle, directly or through others, form a
   candidate cluster.  Clusters are the unit of work; one that is too large
   for a task is split into blocks, and every pair of blocks becomes a task.
4. In a task, the sets are stored in a prefix tree.  Each set walks the tree
   once, level by level: sets with a common beginning share the count of
   common shingles, and a subtree is left as soon as its remaining length
   cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.graph import components
from emporium.llm.hashing import set_key, shingle_sets
from emporium.llm.storage import broadcast_if_small, stored

WORDS = 5
PERCENT = 80
# Shingles that one task holds; a cluster with more is split into blocks.
TASK_SHINGLES = 1_000_000


def _cuts(n: int, percent: int) -> tuple[int, int]:
    """For a set of ``n`` shingles: how many smallest hashes to keep, and how many
    of those, the most frequent ones, may be left out; any similar set still has
    one of the others in common.

    A similar set shares at least ``percent`` of the larger one.  Keeping
    ``spare`` hashes beyond the usual prefix makes both share that many, and the
    smallest partner keeps at least ``common`` spare ones.
    """
    least = -(-percent * n // 100)
    spare = max(1, (100 - percent) * n // 100)
    common = max(1, (100 - percent) * least // 100)
    kept = min(n, n - least + spare)
    return kept, common - 1


def _common_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


class PrefixTree:
    """Sorted integer sets in a tree whose nodes hold runs of common elements."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        # Nodes by number: the depth at which their run ends, a set that holds it, the parent.
        end, holder, parent = [0], [0], [-1]
        leaf = np.zeros(len(sets), np.int64)
        path, last = [0], -1
        for i in sorted(range(len(sets)), key=lambda i: sets[i].astype(">i4").tobytes()):
            shared = _common_start(sets[i], sets[last]) if last >= 0 else 0
            while end[path[-1]] > shared:
                node = path.pop()
                if end[path[-1]] < shared:  # the sets part within this run
                    end.append(shared)
                    holder.append(i)
                    parent.append(-1)
                    path.append(len(end) - 1)
                parent[node] = path[-1]
            if len(sets[i]) > shared:
                end.append(len(sets[i]))
                holder.append(i)
                parent.append(-1)
                path.append(len(end) - 1)
            leaf[i] = path[-1]
            last = i
        for node, above in zip(path[1:], path[:-1], strict=True):
            parent[node] = above
        runs = [sets[h][end[p] if p >= 0 else 0 : e] for h, p, e in zip(holder, parent, end, strict=True)]
        self._lay_out(runs, np.array(parent), leaf, sizes)

    def _lay_out(self, runs: list[np.ndarray], parent: np.ndarray, leaf: np.ndarray, sizes: np.ndarray) -> None:
        """Number the nodes level by level, with what each subtree can offer."""
        below: dict[int, list[int]] = {}
        for node, above in enumerate(parent.tolist()):
            below.setdefault(above, []).append(node)
        order, self.levels, level = [], [], below[-1]
        while level:
            self.levels.append((len(order), len(order) + len(level)))
            order += level
            level = [c for node in level for c in below.get(node, ())]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.parent = np.where(parent[order] < 0, 0, place[parent[order]])
        self.leaf = place[leaf]
        lengths = np.array([len(runs[node]) for node in order], np.int64)
        self.starts = np.concatenate(([0], np.cumsum(lengths)))
        self.elements = np.concatenate([runs[node] for node in order])
        self.last = np.full(len(order), -1, np.int64)
        self.last[lengths > 0] = self.elements[self.starts[1:][lengths > 0] - 1]
        self.low = np.full(len(order), np.iinfo(np.int32).max, np.int64)
        self.high, self.rest = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        np.minimum.at(self.low, self.leaf, sizes)
        np.maximum.at(self.high, self.leaf, sizes)
        for a, b in reversed(self.levels[1:]):
            np.minimum.at(self.low, self.parent[a:b], self.low[a:b])
            np.maximum.at(self.high, self.parent[a:b], self.high[a:b])
            np.maximum.at(self.rest, self.parent[a:b], self.rest[a:b] + lengths[a:b])

    def similar(self, own: np.ndarray, size: int, marks: np.ndarray, percent: int, sizes: np.ndarray) -> np.ndarray:
        """Indexes of the sets that are similar to ``own``, itself among them if stored."""
        marks[own] = 1
        common = np.zeros(len(self.parent), np.int64)
        alive = np.zeros(len(self.parent), bool)
        for k, (a, b) in enumerate(self.levels):
            up = self.parent[a:b]
            open_ = np.ones(b - a, bool) if k == 0 else alive[up]
            if not open_.any():
                break
            sums = np.concatenate(([0], np.cumsum(marks[self.elements[self.starts[a] : self.starts[b]]])))
            at = self.starts[a : b + 1] - self.starts[a]
            so_far = sums[at[1:]] - sums[at[:-1]] + (0 if k == 0 else common[up])
            common[a:b] = so_far
            left = len(own) - np.searchsorted(own, self.last[a:b], "right")
            most = so_far + np.minimum(left, self.rest[a:b])
            need = percent * (size + self.low[a:b])
            fits = (percent * self.low[a:b] <= 100 * size) & (100 * self.high[a:b] >= percent * size)
            alive[a:b] = open_ & fits & ((100 + percent) * most >= need)
        marks[own] = 0
        found = np.flatnonzero(alive[self.leaf])
        both = common[self.leaf[found]]
        return found[100 * both >= percent * (size + sizes[found] - both)]


def link_sets(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None):
    """Link the similar ones among distinct sets of hashes.

    ``sides`` marks the sets as belonging to two blocks, of which only links
    across are wanted.  Returns each set's group, named by its smallest index,
    and a list of the partners of each set.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    shared = int((counts > 1).sum())  # the others count for the length alone
    marks = np.zeros(shared + 1, np.int32)
    ranked = np.split(rank[places.reshape(-1)], np.cumsum(sizes)[:-1])
    short = [np.sort(r[r < shared]).astype(np.int32) for r in ranked]
    tree = PrefixTree(short, sizes)
    group, partners = np.arange(len(sets)), []
    for i, own in enumerate(short):
        found = tree.similar(own, int(sizes[i]), marks, percent, sizes)
        found = found[found != i] if sides is None else found[sides[found] != sides[i]]
        partners.append(found)
        names = np.unique(group[np.append(found, i)])
        if len(names) > 1:
            group[np.isin(group, names)] = names[0]
    return group, partners


def _flat(sets: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)])))


def _sets(width: int):
    """Texts to (id, key, n, hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = list(shingle_sets(part.column(1), width))
                keys = pa.array([set_key(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), keys, pa.array([len(s) for s in sets], pa.int64()), _flat(sets)],
                    ["id", "key", "n", "hashes"],
                )

    return run


def _keys(width: int):
    def run(batches):
        for batch in _sets(width)(batches):
            yield batch.select(["id", "key", "n"])

    return run


def _low_hashes(width: int, percent: int):
    """Texts to rows (hash, key, spare): each set's smallest hashes, and how many may be left out.

    Sets that a task meets again are left out.
    """

    def rows(hashes, keys, spares):
        lengths = [len(h) for h in hashes]
        columns = [np.concatenate(hashes), np.repeat(keys, lengths), np.repeat(spares, lengths)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["hash", "key", "spare"])

    def run(batches):
        met = set()
        for batch in batches:
            hashes, keys, spares, total = [], [], [], 0
            for found in shingle_sets(batch.column(0), width):
                if not len(found) or (key := set_key(found)) in met:
                    continue
                met.add(key)
                kept, spare = _cuts(len(found), percent)
                hashes.append(found[:kept])
                keys.append(key)
                spares.append(spare)
                total += kept
                if total > 100_000:
                    yield rows(hashes, keys, spares)
                    hashes, keys, spares, total = [], [], [], 0
            if hashes:
                yield rows(hashes, keys, spares)

    return run


def _postings(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (hash, key): the rare shingles by which similar sets must meet.

    Most shingles occur in one set only.  They are told apart where the rows of
    a shingle come together, so no list of the shared ones has to be sent around.
    """
    low = texts.mapInArrow(_low_hashes(width, percent), "hash long, key long, spare long")
    by_key = Window.partitionBy("hash").orderBy("key")
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (
        low.withColumn("df", F.count(F.lit(1)).over(whole))
        .withColumn("least", F.first("key").over(whole))
        .withColumn("most", F.last("key").over(whole))
        .withColumn("before", F.lag("key").over(by_key))
        .where("least <> most and (before is null or before <> key)")
    )
    held = (
        shared.select("key", "spare", "df", "hash")
        .repartition("key")
        .groupBy("key", "spare")
        .agg(F.array_sort(F.collect_list(F.struct("df", "hash"))).alias("held"))
        .withColumn("n", (F.size("held") - F.col("spare")).cast("int"))
    )
    rare = held.where("n > 0").select("key", F.explode(F.slice("held", F.lit(1), F.col("n"))).alias("h"))
    return rare.select(F.col("h.hash").alias("hash"), "key")


def _clusters(postings: DataFrame) -> DataFrame:
    """Group keys that share a posted hash, directly or through others."""
    lists = postings.groupBy("hash").agg(F.min("key").alias("hub"), F.max("key").alias("other")).where("hub <> other")
    edges = postings.join(lists.select("hash", "hub"), "hash")
    return components(edges.select(F.col("key").alias("a"), F.col("hub").alias("b")))


def _tasks(members: DataFrame) -> DataFrame:
    """Deal clusters out to tasks: small ones together, a large one as pairs of blocks."""
    sizes = members.groupBy("cluster").agg((F.ceil(F.sum("n") / TASK_SHINGLES)).cast("int").alias("blocks"))
    total = members.agg(F.sum("n")).first()[0] or 0
    bins = max(64, 4 * total // TASK_SHINGLES)
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    return (
        members.join(sizes, "cluster")
        .withColumn("block", block)
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("one", F.least("block", "facing"))
        .withColumn("two", F.greatest("block", "facing"))
        .withColumn("bin", F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins))))
        .select("bin", "one", "two", "block", "cluster", "key", "copies")
    )


def _link(percent: int):
    """Link the sets of one task, cluster by cluster."""

    def run(table: pa.Table) -> pa.Table:
        keys, clusters = table["key"].to_numpy(), table["cluster"].to_numpy()
        blocks, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        across = table["one"][0].as_py() != table["two"][0].as_py()
        hashes = table["hashes"].combine_chunks()
        flat, places = hashes.values.to_numpy(), hashes.offsets.to_numpy()
        order = np.lexsort((keys, clusters))
        once = np.ones(len(order), bool)
        once[1:] = keys[order][1:] != keys[order][:-1]
        order = order[once]
        out: list[tuple[np.ndarray, ...]] = []
        for rows in np.split(order, np.flatnonzero(np.diff(clusters[order])) + 1):
            sets = [flat[places[r] : places[r + 1]] for r in rows]
            group, partners = link_sets(sets, percent, blocks[rows] if across else None)
            links = np.array([copies[rows[p]].sum() for p in partners], np.int64)
            out.append((keys[rows], keys[rows][group], links))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("key", "root", "links"), columns, strict=True)})

    return run


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Link similar documents; one row per input row.

    Words are runs of anything but ASCII white space, with A-Z read as a-z.
    Returns ``id_col, n_shingles, component_id, n_links``: the size of the
    document's shingle set, the smallest id that links reach from it, and the
    number of other documents linked to it directly.

    A text of fewer words is one shingle.  A NULL text or one without words
    has an empty set, links with nothing and is its own component.  NULL ids
    are ignored when a component is named, and a component of NULL ids alone
    has a NULL name.  Repeated rows count as copies.  Other columns are not
    read.  Shingles are compared by 64-bit hashes.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    keyed = stored(texts.mapInArrow(_keys(words), "id long, key long, n long"), "set-keys")
    folded = keyed.where("n > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.count(F.lit(1)).alias("copies"))
    postings = stored(_postings(texts.select("text"), words, percent), "postings")
    clusters = _clusters(postings).withColumnsRenamed({"node": "key", "component": "cluster"})
    members = stored(clusters.join(folded, "key"), "members")

    wanted = broadcast_if_small(members.select(F.col("id").alias("wanted")).distinct())
    sets = (
        texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")))
        .select("id", "text")
        .mapInArrow(_sets(words), "id long, key long, n long, hashes array<long>")
    )
    tasks = broadcast_if_small(stored(_tasks(members), "tasks"), 160)
    links = stored(
        sets.select("key", "hashes").join(tasks, "key").groupBy("bin", "one", "two").applyInArrow(_link(percent), "key long, root long, links long"),
        "links",
    )

    joined = components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    named = (
        folded.join(joined.withColumnRenamed("node", "key"), "key", "left")
        .join(counts, "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    result = named.join(names, "component").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    result = broadcast_if_small(stored(result, "components"))
    return keyed.join(result, "key", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("n_links")).otherwise(0).alias("n_links"),
    )


def one_per_group(documents: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    All columns stay.  Rows that repeat id and text are kept once; a row with a
    NULL id stays if its group has no other id.
    """
    named = near_duplicates(documents)
    kept = stored(named.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").count(), "kept-ids")
    kept = broadcast_if_small(kept.withColumnRenamed("doc_id", "_id"))
    joined = documents.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")))
    repeated = joined.where(F.col("count") > 1).dropDuplicates(["doc_id", "text"])
    return joined.where(F.col("count") == 1).union(repeated).select(*documents.columns)


def near_duplicates_job(spark, folder: str) -> DataFrame:
    """Near duplicates of the whole documents table in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
