"""Corpus operators against plain recomputation on small texts made up for these tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from airpanel.llm import blocks, decontaminate, language_model, packing, passages, quality, rolling, sharding, simhash, substrings, urls, vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, node int, block int"


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, periodic, empty, missing, odd and long texts; one row occurs twice."""
    base, passage = words(120, 1), words(50, 2)
    rows = [base, base, base.replace("a", "e", 1), f"{words(30, 3)} {passage} {words(20, 4)}", f"{passage} {words(9, 5)}",
            "na " * 90, "", None, "\x00\x1c ½ .", "eins zwei", words(4000, 6), "drei\tvier\n\nfünf"]
    return [(i, t) for i, t in enumerate(rows)] + [(3, rows[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t), "x", 1, 2) for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_repeated_word_sequences(docs, texts, empty):
    found = Counter(tuple(w[i : i + 35]) for w in (split(t) for _, t in texts) for i in range(len(w) - 34))
    want = []
    for i, t in texts:
        w = split(t)
        gone = {j for a in range(len(w) - 34) if found[tuple(w[a : a + 35])] > 1 for j in range(a, a + 35)}
        want.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    assert sorted(map(tuple, substrings.remove_repeated_passages(docs).collect())) == sorted(want)
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_earlier_passages(docs, texts, empty):
    seen, want = set(), []
    for i, t in sorted(texts, key=lambda x: x[0]):
        b, gone = (t or "").encode(), set()
        for a in range(len(b) - 99):
            if b[a : a + 100] in seen:
                gone.update(range(a, a + 100))
            seen.add(b[a : a + 100])
        want.append((i, len(b), len(gone), sum(j - 1 not in gone for j in gone), bytes(x for j, x in enumerate(b) if j not in gone), "en"))
    got = passages.remove_earlier_passages(docs, carry=["lang"])
    assert sorted((*r[:4], bytes(r[4]), r[5]) for r in got.collect()) == sorted(want)
    strings = passages.remove_earlier_passages(docs, as_text=True).select("doc_id", "kept")
    assert sorted(map(tuple, strings.collect())) == sorted((w[0], w[4].decode("utf-8", "ignore")) for w in want)
    assert passages.remove_earlier_passages(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    codes = {}
    for i, t in texts:
        w = split((t or "").encode().lower().decode())
        h = [xxhash.xxh64_intdigest(b" ".join(w[a : a + 3]), 42) for a in range(max(1, len(w) - 2))] if w else []
        codes[i] = sum(1 << bit for bit in range(64) if sum(x >> bit & 1 for x in h) * 2 > len(h))
    group = {i: i for i in codes}
    for _ in codes:
        group = {i: min(group[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3) for i in codes}
    got = {(r[0], r[1] % (1 << 64), r[2]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(i, codes[i], group[i]) for i in codes}
    assert simhash.near_duplicates(empty).count() == 0


def test_one_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d = (words(80, i) for i in range(20, 24))
    rows = [(1, a), (1, b), (1, b), (2, a), (None, a), (None, c), (None, c), (5, d), (4, d), (None, d)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, df, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (1, b), (None, c), (4, d)], key=str)


def test_covering_masks_miss_any_three_bits():
    masks = simhash.covering_masks(3)
    draw = random.Random(0)
    for _ in range(3000):
        bits = sum(1 << b for b in draw.sample(range(64), 3))
        assert any(not m & bits for m in masks)


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(300, 8))
    rows[100:220] = rows[0] + 0.15 * draw.normal(size=(120, 8))
    rows[230:240] = rows[1]
    odd = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [1.0] * 7, []]
    table = [(i, v) for i, v in enumerate([*rows.tolist(), *odd])]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(300)
    for _ in range(300):
        group = np.where(near, group[None, :], 300).min(axis=1)
    want = [(i, int(near[i].sum()) - 1, int(group[i])) for i in range(300)] + [(i, 0, i) for i in range(300, 306)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vectors.near_vectors(df, cell_rows=40).collect())) == want
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [urls.Rule("allow", "com"), urls.Rule("block", "a.com", "/en/"), urls.Rule("block", "net", "/x*/y")]
    cases = {
        "https://www.A.com/en/1?q=/": ("www.a.com", "/en/1", "a.com/en/", "block"), "http://ba.com/en/": ("ba.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"), "http://n.net/xab/c/yz#f": ("n.net", "/xab/c/yz", "net/x*/y", "block"),
        "a.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u, "old", 1, 2) for u in [*cases, "http://a.com"]], "url string, rule string, best int, size int")
    got = urls.judge_urls(table, rules)
    assert {(r.best, r["size"]) for r in got.collect()} == {(1, 2)}
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == cases and got.count() == 8
    assert urls.judge_urls(table.limit(0), rules).count() == 0 and urls.judge_urls(table, []).where("verdict = 'allow'").count() == 8


def test_shards_are_gapless_and_stable(spark):
    df = spark.range(4000).select(F.when(F.col("id") > 3, F.col("id") % 3000).alias("id"), *[F.lit("x").alias(c) for c in ("_row", "row", "group", "bucket", "of", "before", "number", "slot")])
    assert sharding.shard_records(df.limit(0), "id", [1.0]).count() == 0
    rows = sharding.shard_records(df, "id", [1.0, 1.0, 2.0], grown_by=1.0).collect()
    assert {tuple(r)[1:8] for r in rows} == {("x",) * 7}
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    assert 0.45 < sum(r.shard == 2 for r in rows) / len(rows) < 0.55


def test_quality_is_learnt(spark):
    good, junk = [words(40, i) for i in range(300)], [f"{'buy *** ' * (i % 9 + 3)}now" for i in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *junk])] + [(600, None), (601, "")], "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality")).where("doc_id < 600")
    weights = quality.fit(df, labels.where("doc_id % 2 = 0"))
    scores = {r[0]: r[1] for r in df.select("doc_id", quality.score(F.col("text"), weights, spark)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i < 300) for i in range(1, 600, 2)]) > 0.97
    assert scores[600] == scores[601] and 0 <= scores[600] <= 1
    assert not quality.fit(df, labels.limit(0)).any()


def test_benchmark_items_with_edits(spark):
    item = words(20, 8)
    edited = item[:30] + "Q" + item[31:60] + item[61:]
    texts = [f"{words(50, 9)} {item.replace('a', 'A').replace(' ', chr(10) + ' ')} x", f"y\n{edited} {words(9, 10)}", words(200, 11), "", None, item[: len(item) // 2]]
    df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item): r.edits for r in decontaminate.find_items(df, items).collect()}
    assert got == {(0, 7): 0, (1, 7): 2}
    assert decontaminate.find_items(df, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["Q: What is\n2+2? Four.", "what is 2+2?", "somewhat is 2+2?", "what is 2+3?", "a catalogue, a cat.", "catalogue",
             "So: name the capital city of Francia!", "Surname the capital city of France"]
    df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is 2+2?"), (2, "cat"), (3, " "), (4, "Name the capital city of France")], "item_id long, text string")
    got = {(r.doc_id, r.item, r.edits, r.end) for r in decontaminate.find_items(df, items).collect()}
    assert got == {(0, 1, 0, 15), (1, 1, 0, 12), (4, 2, 0, 18)}  # item 4 allows one edit, and the last text has a word that goes on
    edited = df.select(F.lit("He said: name the capitol city of France, now").alias("text"))
    found = edited.select(F.explode(decontaminate.items_in(F.col("text"), items))).select("col.*").distinct().collect()
    assert list(map(tuple, found)) == [(4, 1, 40, 31)]


def test_bit_parallel_distance():
    draw = random.Random(5)
    for _ in range(200):
        a, b = ("".join(draw.choice("abc") for _ in range(draw.randint(1, 12))) for _ in "ab")
        row = [0] * (len(b) + 1)  # an occurrence may begin anywhere
        for i, x in enumerate(a, 1):
            before, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        assert decontaminate.closest_end(a, b)[0] == min(row)
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        assert decontaminate.closest_end(a, b, whole=True)[0] == row[-1]


def test_packing_is_a_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs, path, capacity=64).collect()
    encode, want = Tokenizer.from_file(path).encode, []
    for i, t in texts:
        ids = np.array([*encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, n, a, len(ids[a : a + 64]), zlib.crc32(ids[a : a + 64].tobytes())) for n, a in enumerate(range(0, len(ids), 64))]
    assert sorted(tuple(r[:5]) for r in rows) == sorted(want)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert packing.pack(docs.limit(0), path).count() == 0
    assert max(filled.values()) <= 64 and len(filled) <= math.ceil(sum(r.length for r in rows) / 64) + 1


def test_words_have_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["<|ENDOFTEXT|> A <|endoftext|>", "x<|EndOfText|>Y ABC, abc", "it's. we're, 5. a.b, É. »,", "..., foo.. bar.,", "ŉ. ǆ, İstanbul. ﬁ, ².", "abc", ""]
    few = packing.WordIds(path, most=3)  # forgets words between the texts
    for text in [*texts, *reversed(texts)]:
        assert np.frombuffer(few.encode([text.encode()])[0], "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_long_sequences_have_the_same_anchors(monkeypatch):
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    want = rolling.anchors(hashes, 30)
    monkeypatch.setattr(rolling, "_MOST_PLACES", 1 << 10)
    assert rolling.anchors(hashes, 30).tolist() == want.tolist()


def test_language_model(docs, texts, empty):
    rows = language_model.score_texts(docs, F.col("key") % 3 != 0).collect()
    tokens = [(i, [*split((t or "").encode().lower().decode()), None]) for i, t in texts]
    seen = Counter(w for i, ws in tokens if i % 3 for w in ws)
    total = sum(seen.values())
    want = sorted((i, len(ws), sum(seen[w] > 0 for w in ws), total, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws)) for i, ws in tokens)
    for got, expected in zip(sorted(map(tuple, rows)), want, strict=True):
        assert got[:5] == pytest.approx(expected) and got[5] <= 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_language_model_learns_from_all_texts_in_every_round(spark):
    """Few words, but so long that the texts fill several blocks."""
    draw = random.Random(4)
    texts = [" ".join(draw.choice("abcdef"[i % 3 :]) * 50_000 + draw.choice("xyz") for _ in range(20)) for i in range(14)]
    df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    keys, first = language_model.tokens([t.encode() for t in texts])
    kinds, model = (keys % np.uint64(language_model.CLASSES)).astype(np.int64), language_model.start_model(2)
    for _ in range(3):
        model = language_model.reestimated(language_model.expected_counts(kinds, first, model))
    counts, words = np.bincount(kinds), np.bincount((np.unique(keys) % np.uint64(language_model.CLASSES)).astype(np.int64))
    seen = Counter(keys.tolist())
    each = np.log10([seen[k] + 1 for k in keys.tolist()]) - np.log10(counts + words + 1)[kinds]
    want = language_model.likelihoods(kinds, first, model) / np.log(10) + np.add.reduceat(each, first[:-1])
    got = language_model.score_texts(df, F.lit(True), states=2, rounds=3).orderBy("doc_id").collect()
    assert [r.score for r in got] == pytest.approx(want.tolist())


def test_word_shapes_are_told_apart():
    shapes = [f"{a}{b}{c}" for a in "abcdefghijkl" for b in "abcdefghijkl" for c in "abcdefghijkl"]
    keys, _ = language_model.tokens([" ".join(shapes).encode()])
    assert len(np.unique(keys % np.uint64(language_model.CLASSES))) > 700


def test_arrays_are_added_over_many_tasks(spark):
    rows = [(np.array([i, 1.0, -i / 2]).tobytes(),) for i in range(50)]
    df = spark.createDataFrame(rows, "a binary").repartition(40)
    assert blocks.added(df).tolist() == [1225.0, 50.0, -612.5]
    assert blocks.added(df.limit(0)) == 0


def test_expected_counts_sum_over_all_state_paths():
    model = language_model.reestimated(language_model.Model(*(np.random.default_rng(i).random(s) for i, s in enumerate([2, (2, 2), (5, 2)]))))
    texts = [[3, 1, 0], [4, 0], [2, 2, 1, 0], [0]]
    want = [np.zeros_like(x) for x in model]
    for text in texts:
        paths = {}
        for path in np.ndindex(*[2] * len(text)):
            p = model.first[path[0]] * np.prod([model.emits[k, s] for k, s in zip(text, path)])
            paths[path] = p * np.prod([model.next[a, b] for a, b in zip(path, path[1:])])
        for path, p in paths.items():
            share = p / sum(paths.values())
            want[0][path[0]] += share
            for a, b in zip(path, path[1:]):
                want[1][a, b] += share
            for kind, state in zip(text, path):
                want[2][kind, state] += share
    got = language_model.expected_counts(np.concatenate(texts), np.cumsum([0, *map(len, texts)]), model)
    for a, b in zip(got, want, strict=True):
        assert a == pytest.approx(b)


def test_forward_recursion_sums_over_all_state_paths():
    model = language_model.reestimated(language_model.Model(*(np.random.default_rng(i).random(s) for i, s in enumerate([2, (2, 2), (256, 2)]))))
    kinds = np.array([3, 9, 0, 4, 0])
    got = language_model.likelihoods(kinds, np.array([0, 3, 5]), model)
    for value, text in zip(got, (kinds[:3], kinds[3:])):
        total = 0.0
        for path in np.ndindex(*[2] * len(text)):
            p = model.first[path[0]] * model.emits[text[0], path[0]]
            for a, b, kind in zip(path, path[1:], text[1:]):
                p *= model.next[a, b] * model.emits[kind, b]
            total += p
        assert value == pytest.approx(math.log(total))
