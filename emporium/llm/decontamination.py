"""Find benchmark passages in documents: a prefix-filtered join with exact windows.

Every run of ten consecutive item words is a window.  A document that holds a
window holds all its five-word shingles, so it is enough to look for one of
them: the rarest in the documents.  The join works in these steps, all of them
DataFrame operations:

1. documents are read once for places where any benchmark shingle occurs; each
   place keeps the few words around it;
2. the counts of those places order the shingles by rarity, and each window is
   posted under its rarest shingle (a window with a shingle that never occurs
   is dropped);
3. places and windows meet on that shingle; the shingle's offset in the window
   fixes where the window would start, which must leave room for it, and the
   words there are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import BROADCAST_BYTES, broadcast_if_small, stored

WINDOW = 10
SHINGLE = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Lower-case words: letters a-z, digits and everything beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _hash(words: str, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(size)])


def _windows(items: DataFrame, width: int) -> DataFrame:
    """Rows (item_id, words, offset, size, hash): each window with its shingles."""
    return (
        items.select("item_id", _words(F.col("text")).alias("all"))
        .where(F.size("all") > 0)
        .withColumn("width", F.least(F.lit(width), F.size("all")))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("all") - F.col("width"))))
        .select("item_id", F.slice("all", F.col("start") + 1, F.col("width")).alias("words"), "width")
        .distinct()
        .withColumn("size", F.least(F.lit(SHINGLE), F.col("width")))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("width") - F.col("size"))))
        .withColumn("hash", F.xxhash64(F.slice("words", F.col("offset") + 1, F.col("size"))))
    )


def _places(texts: DataFrame, shingles: DataFrame, width: int) -> DataFrame:
    """Where the documents hold a benchmark shingle, with the words around it.

    The shingles are broadcast in as many parts as their counted size needs;
    each part takes one pass, and document words are never shuffled.
    """
    counts = {r["size"]: r["n"] for r in shingles.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    passes = None
    for size, n in sorted(counts.items()):  # one to five sizes
        parts = -(-n * 32 // BROADCAST_BYTES)
        for part in range(parts):
            wanted = shingles.where((F.col("size") == size) & (F.pmod("hash", F.lit(parts)) == part)).select("hash")
            at = (
                texts.select("doc_id", "text_key", F.posexplode("all").alias("at", "word"), "all")
                .where(F.col("at") + size <= F.size("all"))
                .withColumn("hash", F.xxhash64(F.array(*[F.get("all", F.col("at") + k) for k in range(size)])))
                .join(F.broadcast(wanted), "hash")
                .withColumn("lead", F.least("at", F.lit(width - 1)))
                .select(
                    "doc_id", "text_key", "at", "hash", "lead",
                    F.slice("all", F.col("at") - F.col("lead") + 1, F.col("lead") + width).alias("around"),
                )
            )
            passes = at if passes is None else passes.union(at)
    return passes


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Measure how much of each document is benchmark text; one row per input row.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are not read.  Returns ``doc_id, n_words, n_hit, n_items, items``:
    the document's words, those inside an occurring window, and the sorted ids
    (as strings) of the items with an occurring window.  An item of fewer
    words than a window is one window.  A NULL text has no words.  Repeated
    documents get equal rows, repeated items count once, and an item with a
    NULL id marks words but is not listed.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("all"))
    sizes = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.size(_words(F.col("text"))).cast("long").alias("n_words")
    )
    windows = stored(_windows(benchmark, window), "windows")
    places = _places(texts, stored(windows.select("size", "hash").distinct(), "shingles"), window)
    if places is None:
        none = F.array().cast("array<string>")
        return sizes.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"), none.alias("items"))
    places = stored(places, "places")

    rarity = places.groupBy("hash").agg(F.count(F.lit(1)).alias("seen"))
    posted = (
        windows.join(broadcast_if_small(rarity), "hash", "left")
        .groupBy("item_id", "words", "width")
        .agg(
            F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "hash", "offset")).alias("rarest"),
        )
        .where("rarest.seen > 0")
        .select("item_id", F.col("words"), "width", "rarest.hash", "rarest.offset")
    )
    start = F.col("lead") - F.col("offset")
    found = (
        places.join(broadcast_if_small(stored(posted, "posted-windows"), 400), "hash")
        .where((start >= 0) & (start + F.col("width") <= F.size("around")))
        .where(F.slice("around", start + 1, F.col("width")) == F.col("words"))
        .select("doc_id", "text_key", "item_id", (F.col("at") - F.col("offset")).alias("start"), "width")
    )
    covered = F.aggregate(
        F.array_sort("runs"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, r: F.struct(
            (a["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], a["end"]))).alias("n"),
            F.greatest(a["end"], r["end"]).alias("end"),
        ),
        lambda a: a["n"].cast("long"),
    )
    hits = (
        found.groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct("start", (F.col("start") + F.col("width")).alias("end"))).alias("runs"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
        .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), covered.alias("n_hit"), "items")
    )
    hits = broadcast_if_small(stored(hits, "benchmark-hits"), 200)
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return sizes.join(hits, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(items).cast("long").alias("n_items"), items.alias("items")
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark passage; all columns stay."""
    keyed = documents.withColumn("_key", F.xxhash64("text"))
    found = benchmark_overlap(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark)
    bad = stored(found.where("n_hit > 0").select(F.col("doc_id").alias("_key")).distinct(), "contaminated-texts")
    return keyed.join(broadcast_if_small(bad), "_key", "left_anti").select(*documents.columns)


def benchmark_overlap_job(spark, folder: str) -> DataFrame:
    """Benchmark overlap of every document in ``folder``, with the items' ids digested."""
    found = benchmark_overlap(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
