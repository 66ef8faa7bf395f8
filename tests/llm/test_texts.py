"""Text operators against brute force, on small made-up documents with odd rows."""

import math
import os
import random
import re

import numpy as np
import pytest
import xxhash

from grantscope.llm import decontaminate, language, packing, personal_data, repeats, scoring, secret_scan, simhash
from grantscope.llm.suffix_sort import suffix_array

LONG = "the quick brown fox jumps over the lazy dog while seven wizards quietly pack my box with jugs"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and blank texts, copies, a repeated id, and columns whose names operators use."""
    texts = [
        None, "", " \n", LONG, LONG, LONG.upper(), f"start {LONG} end", f"{LONG[:60]} other words follow here",
        "é😀 short", "word " * 3000, "new text without any partner at all in this table",
    ]
    rows = [(i, t, "en", i) for i, t in enumerate(texts)] + [(4, LONG, "en", 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, print long")


def test_suffix_array_is_sorted():
    draw = np.random.default_rng(3)
    for size in range(1, 80):
        data = draw.integers(0, 1 + size % 4, size).astype(np.uint8)
        text = data.tobytes()
        assert suffix_array(data, size).tolist() == sorted(range(size), key=lambda i: text[i:])


def test_repeats_match_brute_force(spark, docs):
    first, expected = {}, []
    rows = sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect())
    for doc_id, text in rows:
        for k in range(len(text) - 49):
            first.setdefault(text[k : k + 50], doc_id)
    for doc_id, text in rows:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < doc_id:
                gone[k : k + 50] = True
        expected.append((doc_id, len(text), int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone])))
    found = repeats.remove_repeats(spark, docs).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == sorted(expected)
    assert repeats.remove_repeats(spark, docs.limit(0)).count() == 0


def test_suffix_arrays_stay_small_however_much_is_gathered(monkeypatch):
    # Made-up texts that all end alike.
    rng = np.random.default_rng(3)
    tail = rng.integers(97, 123, 300, np.uint8)
    texts = [np.r_[rng.integers(97, 123, 200, np.uint8), tail] for _ in range(300)]
    data, sizes = np.concatenate(texts), np.full(300, 500)
    places, _ = repeats.anchors(data, sizes, 50)
    rows, text, low, high = repeats.surroundings(data, sizes, places, 50)
    whole = repeats.earliest_owner(rows, low, high, text, 50)
    sorted_bytes = []
    sort = repeats.suffix_array
    monkeypatch.setattr(repeats, "suffix_array", lambda d, reach: sorted_bytes.append(len(d)) or sort(d, reach))
    monkeypatch.setattr(repeats, "PART", 20_000)
    by_part = repeats.owners_by_part(rows, low, high, text, 50)
    assert len(sorted_bytes) > 10 and max(sorted_bytes) < 60_000

    def removed(bits):
        starts = [places[bits >> k & 1 == 1] - 30 + k for k in range(31)]
        return {int(s) + i for s in np.unique(np.concatenate(starts)) for i in range(50)}

    assert removed(by_part) == removed(whole) != set()


def test_only_surroundings_that_differ_are_sorted(monkeypatch):
    # Made-up texts: each of ten passages stands in ten texts, between letters of their own.
    rng = np.random.default_rng(4)
    passages = rng.integers(97, 123, (10, 1000), np.uint8)
    texts = [np.r_[rng.integers(97, 123, 60, np.uint8), passages[i % 10], rng.integers(97, 123, 60, np.uint8)] for i in range(100)]
    data, sizes = np.concatenate(texts), np.full(100, 1120)
    places, (_, first, last) = repeats.anchors(data, sizes, 50)
    windows = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
    assert windows.tolist() == [i * 1120 + k for i in range(100) for k in range(1071)]
    rows, text, _, _ = repeats.surroundings(data, sizes, places, 50)
    low, high = first - places + 30, last - places + 30
    sorted_bytes = []
    sort = repeats.suffix_array
    monkeypatch.setattr(repeats, "suffix_array", lambda d, reach: sorted_bytes.append(len(d)) or sort(d, reach))

    def removed():
        rows[~repeats.windows_only(low, high, 50)] = 0
        bits = repeats.earliest_owner(rows, low, high, text, 50)
        return sorted(int(s) for k in range(31) for s in places[bits >> k & 1 == 1] - 30 + k)

    owner, whole = {}, data.tobytes()
    expected = [s for s in windows.tolist() if owner.setdefault(whole[s : s + 50], s // 1120) < s // 1120]
    assert len(expected) >= 90 * 951
    assert removed() == expected
    assert 0 < sorted_bytes[0] < len(data) / 4
    # Hashes that all collide cost time, but change nothing.
    monkeypatch.setattr(repeats, "row_hashes", lambda r: np.zeros(len(r), np.uint64))
    assert removed() == expected


def test_fingerprints_and_groups_match_brute_force(spark, docs):
    def slow(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(r.doc_id, slow(r.text)) for r in docs.collect()]
    group = {i: i for i, _ in prints}
    for _ in prints:
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    found = simhash.near_duplicates(spark, docs).collect()
    assert sorted((r.doc_id, r.print % 2**64, r.component_id) for r in found) == sorted(
        (i, p, group[i]) for i, p in prints)
    kept = simhash.keep_first(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_missing_and_repeated_ids_lose_no_document(spark):
    # Made-up texts.
    other, third = "a completely different story about ships and harbours in winter", "nobody has read this third text yet"
    rows = [(None, LONG), (None, other), (7, third), (7, LONG.upper()), (7, "one more text under a used id"), (8, third), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_first(spark, docs)
    assert sorted(kept.collect(), key=str) == sorted([(7, LONG.upper()), (None, other), *rows[2:5:2]], key=str)
    benchmark = spark.createDataFrame([(1, other), (2, third)], "item_id long, text string")
    clean = decontaminate.drop_contaminated(spark, kept, benchmark)
    assert sorted(r.text for r in clean.collect()) == sorted([LONG.upper(), rows[4][1]])


def test_large_buckets_connect_all_close_fingerprints():
    draw = np.random.default_rng(1)
    prints = np.unique(draw.integers(0, 2**9, 200).astype(np.uint64))
    links = np.concatenate(list(simhash.close_pairs(np.zeros(len(prints), np.int64), prints, 1)))
    group = np.arange(len(prints))
    for _ in range(len(prints)):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    close = np.bitwise_count(prints[:, None] ^ prints) <= 1
    assert (group[:, None] == group)[close].all() and close[links[:, 0], links[:, 1]].all()


def test_reparameterised_questions_are_found(spark):
    # Made-up questions.
    asked = "Anna has 12 apples and gives 5 apples to Ben every 3 days, so how many apples does Anna have after 12 days?"
    changed = asked.replace("12", "20").replace("5 apples", "7 apples").replace("Anna", "Carla")
    mixed = changed.replace("after 20", "after 21")
    rows = [(1, asked), (2, "Well. " + changed), (3, mixed), (4, None), (5, ""), (6, "Nothing of the kind here.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, asked), (10, None), (11, "short")], "item_id long, text string")
    found = decontaminate.find_questions(spark, docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in found} >= {(1, 9, True), (2, 9, False)}
    assert {r.doc_id for r in found} <= {1, 2, 3}
    assert {r.doc_id for r in decontaminate.drop_contaminated(spark, docs, benchmark).collect()} >= {4, 5, 6}


def test_copied_passages_are_found_wherever_they_start(spark):
    # Made-up questions.
    words = "which of these seven old rivers flows past the largest stone bridge before it reaches the sea".split()
    short = "why do most cats sleep during the day"
    rows = [(10 * n + k, "so " * k + " ".join(words[2 : 2 + n]) + " then") for n in (12, 13, 14) for k in range(4)]
    rows += [(k, "so " * k + short + " then") for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words) + "?"), (2, short + "?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_questions(spark, docs, benchmark).collect()}
    assert found == {(i, 2 if i < 10 else 1) for i, _ in rows if not 120 <= i < 130}


def test_changed_slots_do_not_hide_a_question(spark):
    # Made-up questions.
    asked = "a farmer counts 12 sheep near the old wooden gate and then walks slowly home, where 12 dogs and 5 cats wait for food"
    rows = [(1, asked.replace("12 dogs", "13 dogs")), (2, asked.replace("12", "7").replace("5", "7")),
            (3, asked.replace("12 sheep", "8 sheep").replace("12 dogs", "9 dogs").replace("slowly", "quickly"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, asked)], "item_id long, text string")
    found = decontaminate.find_questions(spark, docs, benchmark).collect()
    assert {(r.doc_id, r.exact) for r in found} == {(1, False), (2, False)}


def test_short_questions_and_lists_are_found_word_for_word(spark):
    # Made-up questions.
    items = [(1, "What is 7 plus 5?"), (2, "Order 3, 9, 27, 81, 243, 729, 2187, 6561 and 19683."), (3, "Who painted Guernica?"),
             (4, "Do Anna, Ben, Carla, Dora, Emil and Fritz like Greta?")]
    rows = [(n, f"so he asked, {text} Then all went on") for n, text in items]
    rows += [(5, "What is 7 plus 6?"), (6, "Order 3, 9, 27, 81, 243, 729, 2187, 6561 and 19684."), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (8, "?!"), (9, None)], "item_id long, text string")
    found = decontaminate.find_questions(spark, docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in found} == {(n, n, True) for n, _ in items}


def test_scores_add_up_and_do_not_depend_on_the_way_of_looking_up(spark, docs):
    held = docs.doc_id % 3 == 0
    found = sorted(scoring.score(spark, docs, held).collect())
    other = sorted(scoring.score(spark, docs, held, broadcast_values=0).collect())
    assert [[round(v, 6) if isinstance(v, float) else v for v in r] for r in found] == [
        [round(v, 6) if isinstance(v, float) else v for v in r] for r in other]
    rows = docs.collect()
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    trained = [w for r in rows if r.doc_id % 3 for w in tokens(r.text)]
    total = len(trained) + 0.1 * (len(set(trained)) + 1)
    expected = sorted((r.doc_id, sum(math.log10((trained.count(w) + 0.1) / total) for w in tokens(r.text))) for r in rows)
    assert np.allclose([r.base_score for r in found], [b for _, b in expected])


def test_byte_probabilities_sum_to_one():
    context = np.uint64(0x6162) << np.uint64(8)
    keys = context | np.arange(256, dtype=np.uint64)
    counts = np.zeros(256, np.int64)
    counts[[97, 98]] = 9, 3
    chances = 10 ** scoring.log_probabilities(keys, counts, 2)
    assert abs(chances.sum() - 1) < 1e-9 and chances.argmax() == 97


def test_base_spans_of_personal_data(spark):
    # Made-up addresses and numbers.
    rows = [
        (1, "é a@b.com_c@d.org a@b 1.2.3.4.5.6.7.8 256.1.1.1"), (2, None), (3, ""), (3, "x@y.zz"),
        (4, "4111 1111-1111 1111 and +1 (407) 555-7710, 4111111111111112"), (5, "1 2 3 4 " * 2000),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(spark, docs).collect()
    got = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.base]) for r in found)
    assert got == [
        (1, [("email", 2, 9), ("email", 9, 17), ("ip", 22, 29), ("ip", 30, 37)]), (2, []), (3, []), (3, [("email", 0, 6)]),
        (4, [("card", 0, 19), ("phone", 24, 41)]), (5, []),
    ]
    clean = {r.text for r in personal_data.redact(spark, docs).where("doc_id in (2, 3)").collect()}
    assert clean == {None, "", "<email>"}


def test_secret_spans_match_the_plain_patterns(spark):
    # Made-up credentials.
    rows = [(1, 'é API_key = "abcdefghijkl" token:short'), (2, None), (3, "AKIA" + "Z" * 20 + "\n" + "0af" * 6), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", secret_scan.find_secrets(spark, docs.text).alias("s")).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.s] for r in found} == {
        1: [("assign", 2, 25)], 2: [], 3: [("access", 0, 24), ("hex", 25, 43)], 4: []}


def plain_spans(text):
    """The spans as `re` finds them, rule by rule."""
    found = [
        (m.start(), k, m.end())
        for k, rule in enumerate(secret_scan.ALL_RULES)
        for m in re.finditer(f"(?P<lead>{rule.lead})(?:{rule.pattern})", text, re.ASCII)
        if m.end() - m.end("lead") >= rule.least
    ]
    return [{"kind": secret_scan.ALL_RULES[k].kind, "start": a, "end": b} for a, k, b in sorted(found)]


def test_automaton_finds_the_spans_of_every_rule():
    # Made-up texts from pieces of credentials.
    pieces = [
        "token", "Secret", "PASSWD", "api_key", "=", ":", " ", '"', "'", "abc", "/", ".", "@", "\n", "é", "😀", "0f",
        "deadbeef01234567", "AKIA", "Z9" * 8, "ghp_", "x1" * 20, "xoxb-", "AIza", "sk_live_", "eyJ", "pä55",
        "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "https://", "user", "https://user:pä55@",
        "eyJhbGciOiJI.eyJzdWIiOiIx.c2ln",
    ]
    draw = random.Random(5)
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 30))) for _ in range(5000)]
    found, walks = secret_scan.tables(secret_scan.ALL_RULES)
    got = secret_scan.scan_texts([t.encode() for t in texts], secret_scan.ALL_RULES, found, walks)
    assert got == [plain_spans(t) for t in texts]
    assert {s["kind"] for spans in got for s in spans} == {r.kind for r in secret_scan.ALL_RULES}


def test_rules_may_cross_lines_but_not_texts():
    rules = (secret_scan.Rule("pair", r"a\s+b"),)
    found, walks = secret_scan.tables(rules)
    got = secret_scan.scan_texts([b"a", b"b a\n\nb", b"", b"b"], rules, found, walks)
    assert got == [[], [{"kind": "pair", "start": 2, "end": 6}], [], []]


def test_languages_are_told_apart(spark):
    # Made-up texts from two small vocabularies.
    draw = np.random.default_rng(2)
    words = {"aa": ["kato", "miru", "sena", "toki"], "bb": ["blug", "strom", "pfand", "grix"]}
    rows = [(i, " ".join(draw.choice(words[k], 40)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "123 !", None)], "doc_id long, text string, lang string")
    references = language.reference_texts(docs.where("doc_id % 4 > 0"))
    found = language.identify(spark, docs, references).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") for r in found)


def test_references_are_bounded_without_ids_and_not_made_of_openings(spark):
    # Made-up texts that share a long opening.
    opening = "licence " * 300
    texts = [opening + " ".join(f"word{chr(97 + (i * k) % 26)}{chr(97 + k % 26)}" for k in range(3000)) for i in range(60)]
    docs = spark.createDataFrame([(None, t, "aa") for t in texts * 3], "doc_id long, text string, lang string")
    sent = []
    collect = type(docs).collect
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(docs), "collect", lambda frame: sent.append(collect(frame)) or sent[-1])
        found = language.reference_texts(docs, reference_bytes=10_000)
    assert len(found["aa"]) == 10_000 and found["aa"].count(b"licence") < 600
    assert max(map(len, sent)) <= 5


def test_packing_places_every_token_once(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenise(spark, docs, path, limit=64)
    placed = packing.pack(spark, pieces.drop("ids"), limit=64).toPandas()
    assert placed["length"].sum() == pieces.toPandas()["length"].sum() and (placed["length"] <= 64).all()
    placed = placed.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (placed["offset"] == ends - placed["length"]).all() and ends.max() <= 64
    assert re.fullmatch("long|bigint", dict(pieces.dtypes)["length"])
