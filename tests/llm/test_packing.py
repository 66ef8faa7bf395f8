"""Token ids and their places, against the tokenizer's own output."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from grantscope.llm import packing, tiers
from grantscope.llm.tokens import ByteTexts, WordTexts

# Made-up texts: odd spacing, marks, scripts, special tokens by name.
ODD_TEXTS = [
    None, "", " ", "a", "a  b   c\n d\n \ne ", "don't It's I'LL", "<|endoftext|> ends", "Ünï ÇA ΣΑΣ İstanbul straße",
    "a\0b a\x1cb", "１２ ½² 12345 a1b2!!! ...", "你好 世界", "x" * 3000, "long text " * 2000, "été", "\ud800",
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("kind, name", [(ByteTexts, "byte_bpe_50k.json"), (WordTexts, "word_bpe_49k.json")])
def test_ids_equal_the_tokenizers(kind, name):
    texts, plain = kind(vocabulary(name)), Tokenizer.from_file(vocabulary(name))
    draw = random.Random(1)
    made_up = ["".join(draw.choice(" \n\t ab'sÉ1.<|") for _ in range(draw.randint(0, 12))) for _ in range(2000)]
    for text in [t for t in ODD_TEXTS if t and t != "\ud800"] + made_up:
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(texts.encode(text), "<u4").tolist() == expected, repr(text[:50])


def check_places(rows, texts, name, end_id, limit, size_of):
    """Every id lies in one piece, pieces lie side by side, and sequences keep their size."""
    plain = Tokenizer.from_file(vocabulary(name))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [end_id], "<u4")
        at = 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    unfilled = 0
    for held in by_sequence.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= limit
        unfilled += at != size_of(held[0])
    return unfilled


def test_tiers_hold_every_token_once(spark):
    texts = dict(enumerate(t for t in ODD_TEXTS if t != "\ud800"))
    draw = random.Random(2)
    texts |= {100 + i: "word " * draw.randint(0, 900) for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = tiers.pack_tiers(spark, docs, vocabulary("byte_bpe_50k.json"), step_tokens=8192).collect()
    assert check_places(rows, texts, "byte_bpe_50k.json", tiers.END_ID, 1024, lambda r: r.window) <= 1
    tokens = {}
    for step, window, sequence in {(r.step, r.window, r.sequence_id) for r in rows}:
        tokens[step] = tokens.get(step, 0) + window
    assert len(tokens) > 3 and max(tokens.values()) - min(tokens.values()) <= sum(tiers.WINDOWS)


def test_best_fit_holds_every_token_once(spark):
    texts = dict(enumerate(t for t in ODD_TEXTS if t != "\ud800"))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = packing.pack_texts(spark, docs, vocabulary("word_bpe_49k.json")).collect()
    check_places(rows, texts, "word_bpe_49k.json", packing.END_ID, 4096, lambda r: 4096)


def test_rows_without_ids_repeated_rows_and_empty_tables(spark):
    # Made-up rows: no id, one id twice, and columns that clash with the operator's own.
    rows = [(None, "a b", 1), (None, "a b", 1), (3, "c", 2), (3, "d " * 1500, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    for name, pack in (("byte_bpe_50k.json", tiers.pack_tiers), ("word_bpe_49k.json", packing.pack_texts)):
        whole = sum(len(Tokenizer.from_file(vocabulary(name)).encode(t).ids) + 1 for _, t, _ in rows)
        assert sum(r.length for r in pack(spark, docs, vocabulary(name)).collect()) == whole
        assert pack(spark, docs.limit(0), vocabulary(name)).collect() == []


def random_histograms():
    draw = random.Random(3)
    yield from ({5: 1}, {1024: 3}, {1: 10}, {1: 7, 1024: 1}, {513: 1000, 257: 1000}, {500: 3000})
    for _ in range(200):
        yield {draw.randint(1, 1024): draw.randint(1, 9) for _ in range(draw.randint(1, 30))}


def test_planned_windows_are_full():
    for histogram in random_histograms():
        plan = tiers.Plan(histogram, tiers.WINDOWS, 8192)
        lengths = np.repeat(list(histogram), list(histogram.values()))
        ranks = np.concatenate([np.arange(n) for n in histogram.values()])
        document, found = plan.find(lengths, ranks)
        assert np.array_equal(np.bincount(document, found["size_"]), lengths)
        filled = np.bincount(found["sequence_id"], found["size_"])
        size = np.zeros(len(filled))
        size[found["sequence_id"]] = found["window"]
        assert (filled <= size).all() and (filled < size).sum() <= 1
