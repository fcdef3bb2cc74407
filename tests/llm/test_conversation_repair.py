"""Repairs against all possible edits of small conversations; the turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from emporium.llm.conversation_repair import repair_conversations, with_missing

GRAMMAR = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn int, role string, text string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        tail = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        if not tail:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append(None if tail[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Try every edit of every turn, with up to two inserted turns at every place."""
    found, best = faults(rows), None
    inserts = [i for n in range(3) for i in product(("user", "assistant"), repeat=n)]
    ways = []
    for (_, role, text), fault in zip(rows, found, strict=True):
        extra = 3 if fault == "truncated" else 0
        kept = [] if fault in ("blank", "duplicate") else [(extra, "K", f"{role}:{text}"), *((3 + extra, "R", f"{r}:{text}") for r in ("user", "assistant"))]
        ways.append([(4, "D", None), *kept])
    for edits in product(*ways):
        cost = sum(e[0] for e in edits)
        if best and cost > best[0]:
            continue
        for added in product(inserts, repeat=len(rows) + 1):
            total = cost + 3 * sum(map(len, added))
            if best and total > best[0]:
                continue
            audit, lines = "I" * len(added[0]), [f"{r}:" for r in added[0]]
            for (_, letter, line), more in zip(edits, added[1:], strict=True):
                audit += letter + "I" * len(more)
                lines += ([line] if line is not None else []) + [f"{r}:" for r in more]
            if GRAMMAR.fullmatch("".join(x[:1] for x in lines)) and (best is None or (total, audit) < best[:2]):
                best = (total, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return best


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(8)
    rows = []
    for conv in range(80):
        for _ in range(rng.randint(1, 4)):
            rows.append((conv, rng.choice([None, 0, 1, 2, 5]), rng.choice(["user", "assistant", "assistant", "system", "tool", None]), rng.choice(["Yes.", "Why?", "Cut off", " \t", "Ünd!\n", None])))
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", cost int")).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, row in got.items():
        turns = sorted(((t, r or " ", " " if x is None else x) for c, t, r, x in rows if c == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        known = {t for t, _, _ in turns if t is not None}
        kinds = faults(turns)
        assert row["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == cheapest(turns), turns


def test_a_long_conversation_and_a_lost_one(spark):
    turns = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(20_000) if t != 9_001]
    frame = spark.createDataFrame(turns, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    long, lost = with_missing(repair_conversations(frame), ids).orderBy("conv_id").collect()
    assert (long["cost"], long["gaps"], long["illegal"], long["audit"]) == (3, 1, 1, "K" * 9_001 + "I" + "K" * 10_998)
    assert (lost["cost"], lost["audit"], lost["repaired_sha256"]) == (0, "", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(frame.limit(0)).collect() == []
