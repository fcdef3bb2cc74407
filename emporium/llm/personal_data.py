r"""Find personal data by fixed patterns, then by the contexts those finds appear in.

Four patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  These seeds teach lexical patterns: the words just before them
("call me on", "card no.").  Seeds, other number-like or address-like strings
and the patterns form a graph, which is scored in rounds: a pattern is as
reliable for a kind as the share of its distinct instances known to be of that
kind, and a string is as likely of a kind as its best pattern says.  Strings
that end above the threshold are personal data that the fixed patterns missed.

Documents are read once; only finds and candidates go on, and scores are
aggregated per pattern.  Everything is made of built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import broadcast_if_small, stored

KINDS = ("email", "ip", "card", "phone")
# \G: a find may start where the previous one ended; elsewhere it starts a run.
# Possessive repeats match the same strings and keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
# Strings that may be personal data in another spelling: long numbers with
# separators, and addresses with a written-out or bracketed "at".
CANDIDATE = (
    r"\+?[0-9(](?:[\x20()./:-]{0,2}[0-9]){5,}+"
    r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?|\x20dot\x20)[A-Za-z0-9-]++)++"
)
CANDIDATE_HINT = r"[0-9][^A-Za-z]{0,3}[0-9]|@|\(at\)|\[at\]|\x20at\x20"
CONTEXT = r"((?:\p{L}+[^\p{L}0-9]{1,3})?\p{L}+[^\p{L}0-9]{0,3})$"
# Most characters between members of a list.
LIST_GAP = 3
ROUNDS = 3
SUPPORT = 3
THRESHOLD = 0.7
_BLOCK = 128
_CHUNK = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, add: Callable[[Column, Column], Column] = lambda a, b: a + b) -> Column:
    """Sums of an array of integers from 0 up to and including each place; ``add`` may be another such operation.

    Works in blocks, as appending one by one would copy long arrays each time.
    """

    def sums(part: Column, first: Column) -> Column:
        return F.aggregate(
            part,
            F.struct(first.cast("int").alias("now"), F.array().cast("array<int>").alias("all")),
            lambda a, v: _let(add(a["now"], v).cast("int"), lambda now: F.struct(now.alias("now"), F.concat(a["all"], F.array(now)).alias("all"))),
            lambda a: a["all"],
        )

    def cut(whole: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(_BLOCK)), lambda s: F.slice(whole, s, _BLOCK))

    def join(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, v: add(a, v).cast("int")))
        before = F.concat(F.array(F.lit(0)), sums(totals, F.lit(0)))
        return _let(before, lambda firsts: F.flatten(F.transform(blocks, lambda b, i: sums(b, F.get(firsts, i)))))

    return _let(values, lambda whole: _let(cut(whole), join))


def _finds(df: DataFrame, name: str, pattern: str, hint: str) -> DataFrame:
    """Add column ``name``: an array of (start, end, value, context) of all matches."""
    has = F.col("text").rlike(hint)
    df = df.withColumns(
        {
            "_gaps": F.when(has, F.split("text", pattern)),
            "_found": F.when(has, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))),
        }
    )
    lengths = F.transform("_found", lambda v, i: F.length(F.get("_gaps", i)) + F.length(v))
    df = df.withColumn("_ends", F.when(F.size("_found") > 0, _running(lengths)))
    spans = F.transform(
        "_found",
        lambda v, i: F.struct(
            (F.get("_ends", i) - F.length(v)).alias("start"),
            F.get("_ends", i).alias("end"),
            v.alias("value"),
            F.lower(F.regexp_extract(F.right(F.get("_gaps", i), F.lit(60)), CONTEXT, 1)).alias("context"),
        ),
    )
    empty = F.array().cast("array<struct<start:int,end:int,value:string,context:string>>")
    return df.withColumn(name, F.when(F.size("_found") > 0, spans).otherwise(empty)).drop("_gaps", "_found", "_ends")


def _luhn(digits: Column) -> Column:
    """Whether the weighted digit sum is a multiple of ten."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, v: (a + v).cast("int")) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _is_valid(kind: str):
    return lambda s: _valid(kind, s["value"])


def _tagged(kind: int):
    """Put the kind into a span, in the order that sorts spans."""
    return lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value"), s["context"].alias("context")
    )


def _of_kind(kind: int):
    return lambda s: s["kind"] == kind


def _free(base: str, rest: str) -> Column:
    """The spans of ``rest`` that overlap none of ``base``.

    In order of start, a span is free if no base span before it reaches into
    it and the next one begins after it; spans of ``rest`` never overlap.
    """
    other = F.lit(len(KINDS))

    def select(items: Column, reach: Column) -> Column:
        def free(s: Column, i: Column) -> Column:
            after = F.get(items, i + 1)
            return (s["kind"] == other) & (F.get(reach, i) <= s["start"]) & ~F.coalesce((after["kind"] < other) & (after["start"] < s["end"]), F.lit(False))

        return F.filter(items, free)

    def ends(items: Column) -> Column:
        return _running(F.transform(items, lambda s: F.when(s["kind"] < other, s["end"]).otherwise(0)), F.greatest)

    every = F.array_sort(F.concat(base, F.transform(rest, _tagged(len(KINDS)))))
    return F.when(F.size(rest) > 0, _let(every, lambda items: _let(ends(items), lambda reach: select(items, reach)))).otherwise(F.slice(base, 1, 0))


def _base(documents: DataFrame) -> DataFrame:
    """One stored row per document: its number, the base spans and the other candidates."""
    df = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind in KINDS:
        df = _finds(df, f"all_{kind}", PATTERNS[kind], HINTS[kind])
        df = df.withColumn(kind, F.filter(f"all_{kind}", _is_valid(kind)))
    df = _finds(df, "rest", CANDIDATE, CANDIDATE_HINT)
    tagged = [F.transform(kind, _tagged(k)) for k, kind in enumerate(KINDS)]
    df = df.withColumn("base", F.array_sort(F.concat(*tagged)))
    return df.select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", _free("base", "rest").alias("rest"))


def _candidates(found: DataFrame) -> DataFrame:
    """Rows (row, i, context) of the other candidates; later members of a list have the context of its first."""

    def items(name: str, free: bool) -> Column:
        return F.transform(name, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["context"].alias("context"), F.lit(free).alias("free")))

    every = found.where(F.size("rest") > 0).select("row", F.explode(F.concat(items("base", False), items("rest", True))).alias("i"))
    order = Window.partitionBy("row").orderBy("i.start", "i.end")
    gap = F.col("i.start") - F.lag("i.end").over(order)
    every = every.withColumn("listed", F.coalesce((F.col("i.context") == "") & gap.between(0, LIST_GAP), F.lit(False)))
    first = F.last(F.when(~F.col("listed"), F.col("i.context")), ignorenulls=True).over(order)
    return every.withColumn("context", first).where("i.free")


def _discover(found: DataFrame) -> DataFrame:
    """Rows (row, spans) of candidates that reliable contexts say are personal data."""
    form = F.lower(F.regexp_replace("i.value", r"[\x20()./:-]", ""))
    seeds = found.select(F.explode("base").alias("i")).select("i.context", form.alias("value"), F.col("i.kind").alias("kind"))
    others = stored(_candidates(found).withColumn("value", form).select("row", "context", "value", "i.start", "i.end"), "candidates")
    # Only contexts teach, but what they reveal counts wherever it stands.
    links = others.where("context <> ''").select("context", "value").distinct()
    seeds = stored(seeds.where("context <> ''").distinct(), "seeds")
    known = links.limit(0).select("value", F.lit(0).alias("kind"), F.lit(0.0).alias("score"))
    for _ in range(ROUNDS):
        told = seeds.withColumn("score", F.lit(1.0)).unionByName(links.join(known, "value"))
        totals = seeds.select("context", "value").union(links).distinct().groupBy("context").agg(F.count(F.lit(1)).alias("n"))
        patterns = (
            told.groupBy("context", "kind")
            .agg(F.sum("score").alias("sure"), F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= SUPPORT)
            .join(totals, "context")
            .select("context", "kind", (F.col("sure") / F.greatest("n", "sure")).alias("score"))
        )
        scored = links.join(broadcast_if_small(stored(patterns, "patterns"), 100), "context").groupBy("value", "kind").agg(F.max("score").alias("score"))
        best = scored.groupBy("value").agg(F.max(F.struct("score", (-F.col("kind")).alias("k"))).alias("b"))
        known = stored(best.where(F.col("b.score") > 0).select("value", (-F.col("b.k")).alias("kind"), "b.score"), "scores")
    sure = known.where(F.col("score") >= THRESHOLD).select("value", "kind")
    return (
        others.join(broadcast_if_small(sure, 100), "value")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("found"))
    )


def personal_data(documents: DataFrame) -> DataFrame:
    """List personal data in whole texts; one row per input row.

    Needs doc_id and text; other columns are not read.  Returns ``doc_id, base,
    spans``, arrays of (start, kind, end) sorted by start: code points, end
    exclusive, kind an index into ``KINDS``.  ``base`` holds what the fixed
    patterns find, ``spans`` also what was learned from contexts.  A NULL text
    counts as empty and has no spans.  Repeated rows get equal results.
    """
    found = stored(_base(documents), "personal-data")
    learned = broadcast_if_small(stored(_discover(found), "learned-spans"), 200)
    base = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["kind"].alias("kind"), b["end"].alias("end")))
    more = F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    return found.join(learned, "row", "left").select("doc_id", base.alias("base"), F.array_sort(F.concat(base, more)).alias("spans"))


def as_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _without(text: str, spans: str) -> Column:
    """``text`` with each run of overlapping spans replaced by the kind of its first.

    The text is cut into chunks first: finding a place in a long one means reading all before it.
    """
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def replaced(chunks: Column, reach: Column) -> Column:
        def part(start: Column, end: Column | None = None) -> Column:
            first = F.floor(start / _CHUNK).cast("int")
            size = F.size(chunks) if end is None else F.floor(end / _CHUNK).cast("int") - first + 1
            whole = F.array_join(F.slice(chunks, first + 1, size), "")
            return F.substring(whole, start % _CHUNK + 1, F.length(whole) if end is None else end - start)

        def piece(s: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(reach, i - 1)).otherwise(0)
            return F.when(s["start"] >= before, F.concat(part(before, s["start"]), F.get(names, s["kind"]))).otherwise("")

        return F.concat(F.array_join(F.transform(spans, piece), ""), part(F.element_at(reach, -1)))

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0))
    reach = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return _let(chunks, lambda c: _let(reach, lambda r: replaced(c, r)))


def redact(documents: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets.

    All columns stay; ``n_chars``, if there, is counted anew.  Spans that
    overlap are replaced as one, named by the first.  Documents are matched to
    their spans by id and a hash of the text.
    """
    keyed = documents.withColumn("_key", F.xxhash64("text"))
    found = personal_data(documents.select(F.struct("doc_id", F.xxhash64("text").alias("key")).alias("doc_id"), "text"))
    found = found.where(F.size("spans") > 0).select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.key").alias("_same"), F.col("spans").alias("_spans")).dropDuplicates(["_id", "_same"])
    found = broadcast_if_small(stored(found, "redactions"), 300)
    joined = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_same")), "left")
    clean = joined.withColumn("text", F.when(F.size("_spans") > 0, _without("text", "_spans")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(*documents.columns)


def personal_data_job(spark, folder: str) -> DataFrame:
    """Personal data of every document in ``folder``: counts per kind, all spans, a digest of the base ones."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [F.size(F.filter("base", _of_kind(i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(as_text("base"), 256).alias("base_sha256"), as_text("spans").alias("spans"))
