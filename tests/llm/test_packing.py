"""Packing: ids equal the tokenizer's own, every token has one place, few sequences."""

from __future__ import annotations

import gc
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from emporium.llm import packing
from emporium.llm.packing import WordTokens, pack_documents, place


def test_pieces_cover_all_tokens_without_gaps(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["It's", "École!!", "x1", "12ab", "́z", "日本", "<|endoftext|>", "é", " q", "don't", "a\x1cb", "a\u00a0b"], k=rng.randrange(60))) for _ in range(80)]
    texts += [None, "", " \n", "word " * 300, texts[0]]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length long")
    rows = pack_documents(df, length=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = set()
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        for k, a in enumerate(range(0, len(ids), 64)):
            want.add((i, k, a, len(ids[a : a + 64]), zlib.crc32(np.array(ids[a : a + 64], "<u4").tobytes())))
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(w[3] for w in want) / 64 + 1


def test_random_lengths_fill_the_sequences():
    lengths = np.random.default_rng(1).integers(1, 3000, 3000)
    where, _ = place(lengths, 4096)
    assert where.max() + 1 <= 1.01 * lengths.sum() / 4096 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_word_memo_gives_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens, plain = WordTokens(path), Tokenizer.from_file(path)
    assert tokens.ignores_case_and_marks
    pick, signs = random.Random(5), "aBcÉéİıŉßJ̌Σσς中ﬁ1٣'.,;:!?\"“ \n　"
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 40))) for _ in range(3000)]
    for text in texts + ["It's. It'S? DON'T!", "...", "A.B.", "", "<|EndOfText|> A<|ENDOFTEXT|>b <|endoftext|>."]:
        assert np.frombuffer(tokens(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_workers_forget_a_jobs_words_when_they_turn_to_another(spark):
    def held(batches):
        gc.collect()
        for batch in batches:
            yield batch.slice(0, 1).set_column(0, "id", pa.array([sum(isinstance(x, WordTokens) for x in gc.get_objects())], pa.int64()))

    pack_documents(spark.range(1000).selectExpr("id as doc_id", "concat('word', id) as text")).collect()
    assert {r["id"] for r in spark.range(1000).mapInArrow(held, "id long").collect()} == {0}


def test_a_full_memo_keeps_only_words_that_recur(monkeypatch):
    monkeypatch.setattr(packing, "_MEMO", 100)
    tokens = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in range(60):
        tokens("again " + " ".join(f"w{i}x{k}" for k in range(10)))
        held = [d for d in vars(tokens).values() if isinstance(d, dict)]
        assert sum(map(len, held)) <= 100 + 11 and b"again" in tokens.memo


def test_documents_reach_python_in_small_batches(spark, monkeypatch):
    pieces = packing._pieces

    def checked(*args):
        def small(batches):
            for batch in batches:
                assert batch.num_rows <= 1000
                yield batch

        return lambda batches: pieces(*args)(small(batches))

    monkeypatch.setattr(packing, "_pieces", checked)
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert pack_documents(spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "'word' as text")).count() == 3000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
