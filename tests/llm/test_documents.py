"""Operators on small made-up documents, each against a brute-force version.

Every table here holds the same odd rows: null and empty texts, repeated rows, a null id, a
very long text and extra columns whose names clash with those the operators use inside.
"""

import functools
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm import (
    context_trees, decontamination, language, mixing, near_duplicates, repeated_spans, token_files, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n long, shingle string, score string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(rnd, n, vocabulary=4000):
    return [f"w{rnd.randrange(vocabulary)}" for _ in range(n)]


def table(spark, texts, ids=None, sources=None):
    rows = [(ids[i] if ids else i, t, "en", sources[i] if sources else "a", 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies at both sides of the threshold and shared passages."""
    rnd = random.Random(3)
    passage, base = words(rnd, 90), words(rnd, 160)
    out = [" ".join(base), None, "", "  \n ", "one", "one", "ONE", "a b c d", "A b c d"]
    for edits in (0, 1, 2, 3, 4, 5, 6, 8, 12) * 3:
        copy = list(base)
        for _ in range(edits):
            copy[rnd.randrange(len(copy))] = f"new{rnd.random()}"
        out.append(" ".join(copy))
    for _ in range(20):
        out.append("\n".join([" ".join(words(rnd, 40)), " ".join(passage), " ".join(words(rnd, rnd.randrange(80)))]))
    out.append(" ".join(words(rnd, 30_000) + base[:70] + passage))
    out += [out[0], out[-2]]
    return out


def test_near_duplicates_match_all_pairs(spark, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates.near_duplicate_components(table(spark, texts)).collect()}
    sets = []
    for t in texts:
        own = (t or "").lower().split()
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def test_near_duplicates_among_groups_of_several_sets(spark, monkeypatch):
    # Few different words: many sets share size and prefix, and all buckets are cut into slices.
    monkeypatch.setattr(near_duplicates, "PAIRED_TOGETHER", 5)
    rnd = random.Random(8)
    sets = [frozenset(rnd.sample("abcdefghijklmnopqrstuvwxyz", rnd.choice([4, 7, 8, 9]))) for _ in range(250)]
    got = near_duplicates.near_duplicate_components(table(spark, [" ".join(sorted(s)) for s in sets]), size=1, percent=60).collect()
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 60 * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    assert 20 < len(set(component)) < 240
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates.near_duplicate_components(table(spark, [])).count() == 0
    rows = near_duplicates.near_duplicate_components(table(spark, ["a b", "a b", "a b"], ids=[5, 5, None])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows) == [(0, None), (5, 5), (5, 5)]


def test_repeated_spans_match_brute_force(spark, texts):
    got = {r.doc_id: (r.text, r.n_words, r.n_removed)
           for r in repeated_spans.remove_repeated_spans(table(spark, texts)).collect()}
    first, expected = {}, {}
    for i, t in enumerate(texts):
        own = (t or "").split()
        gone = [False] * len(own)
        for k in range(len(own) - 49):
            if first.setdefault(tuple(own[k:k + 50]), i) < i:
                gone[k:k + 50] = [True] * 50
        expected[i] = (" ".join(w for w, g in zip(own, gone) if not g), len(own), sum(gone))
    assert got == expected
    assert sum(n for _, _, n in got.values()) > 1000


def test_repeated_spans_of_odd_tables(spark):
    assert repeated_spans.remove_repeated_spans(table(spark, [])).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    rows = repeated_spans.remove_repeated_spans(table(spark, [text] * 4, ids=[None, 7, 7, 9])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (7, 0), (7, 0), (9, 60)]


def test_repeated_rows_lose_only_what_an_earlier_document_has(spark):
    rnd = random.Random(6)
    shared = [words(rnd, 55) for _ in range(5)]
    rows = [(10 * i + n, " ".join(s + words(rnd, 60))) for i, s in enumerate(shared) for n in (1, 2)]
    rows += [r for r in rows if r[0] % 10 == 2]
    found = repeated_spans.remove_repeated_spans(table(spark, [t for _, t in rows], ids=[i for i, _ in rows])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == sorted((i, 55 if i % 10 == 2 else 0) for i, _ in rows)


def test_token_ids_do_not_depend_on_the_word_cache(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "CACHED_WORDS", 5)
    texts = ["the cat sat", "the dog ran far", "a cat can't swim, the dog can", "", "one two three four five six seven the"]
    words, whole = token_files.WordTokenizer(TOKENIZER, 2), Tokenizer.from_file(TOKENIZER)
    for text in texts * 2:
        assert np.frombuffer(words.encode([text.encode()])[0], "<u2").tolist() == whole.encode(text).ids


def test_latin_words_need_only_the_model_of_the_tokenizer():
    """Made-up words: ids are those of the whole tokenizer, which other words still take."""
    from tokenizers import Tokenizer

    rnd, whole = random.Random(8), Tokenizer.from_file(TOKENIZER)
    latin = [chr(c) for c in range(33, 256) if chr(c).isprintable()]
    odd = ["'s", "'T", "'ll", "e\u0301", "H\u0331", "\u03a3", "\u0130", "\xa0", "\xad", "\x1d", "\u4e2d", "<|endoftext|>"]
    plain, other = (["".join(rnd.choices(chars, k=rnd.randint(1, 7))) for _ in range(1000)]
                    for chars in (latin + odd[:3] * 9, latin[::9] + odd))
    words = token_files.WordTokenizer(TOKENIZER, 2)

    def check(texts):
        for text, ids in zip(texts, words.encode([t.encode() for t in texts]), strict=True):
            assert np.frombuffer(ids, "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids, text

    check(other)
    words.tokenizer = None
    check([*latin, *plain, "The café's 12 naïve dogs, they'll RUN..."])


def test_token_files_round_trip(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    odd = texts + ["İstanbul don't <|endoftext|> 12% x y é", "😀 naïve—ok"]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(table(spark, odd), path, TOKENIZER, 2)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in odd]
    start = 0
    for row, own in zip(token_files.token_index(spark, path).orderBy("doc_id").collect(), ids, strict=True):
        assert (row.start, row.n_tokens) == (start, len(own))
        assert row.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        start += len(own)
    for i in (1, 0, len(odd) - 1):
        assert [a.tolist() for a in token_files.read_document(spark, path, i)] == [ids[i]]
    assert token_files.encode_to_files(table(spark, []), TOKENIZER, 2).count() == 0


def test_mix_reaches_targets(spark):
    rnd = random.Random(5)
    sources = [rnd.choice(["big"] * 8 + ["b", "c", None, "Z"]) for _ in range(300)] + ["tiny", "empty", "b", "b"]
    texts = [" ".join(words(rnd, rnd.randrange(1, 200))) for _ in range(300)] + ["only four words here", None, "x y", "x y"]
    docs = table(spark, texts, sources=sources)
    pieces, mixed = mixing.mix_sources(docs, block_words=64)
    rows = mixed.collect()
    sizes = {}
    for t, s in zip(texts, sources):
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, capped, total = dict(weights), {}, float(sum(sizes.values()))
    while True:  # share, cut what is above the limit, share the rest again
        rest = total - sum(capped.values())
        over = {s for s in left if rest * left[s] / sum(left.values()) > 3 * sizes[s]}
        if not over:
            break
        capped |= {s: 3.0 * sizes[s] for s in over}
        left = {s: w for s, w in left.items() if s not in over}
    targets = capped | {s: rest * w / sum(left.values()) for s, w in left.items()}
    assert len(rows) == len(texts)
    for s in names:
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(targets[s])
        assert abs(sum(r.taken for r in own) - targets[s]) <= 1
        assert all(r.taken <= 3 * r["size"] and r.source_size == sizes[s] for r in own)
    again = mixing.mix_sources(docs.repartition(7), block_words=64)[1].collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)
    first = {(r.doc_id, r.doc_key): r.slot for r in pieces.groupBy("doc_id", "doc_key").agg(F.min("slot").alias("slot")).collect()}
    assert all(r.first_slot == (first[r.doc_id, r.doc_key] if r.taken else None) for r in rows)
    # Every stretch of the mix holds the large sources in about their shares.
    halves = pieces.where("source = 'big'").selectExpr("slot < %d as early" % (total // 128), "to_word - from_word as n")
    early, late = (r.n for r in halves.groupBy("early").agg(F.sum("n").alias("n")).orderBy("early").collect())
    assert 0.8 < early / late < 1.25
    assert mixing.mix_sources(table(spark, []))[1].count() == 0


def test_leaks_are_found_whole_and_only_those(spark):
    rnd = random.Random(9)
    items = [" ".join(words(rnd, 20)) + ". " + " ".join(words(rnd, 6)) + "." for _ in range(40)] + [None, "", "..."]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    plain = [" ".join(words(rnd, rnd.randrange(400))) for _ in range(60)]
    texts = [*plain, plain[0] + "\n" + items[3].upper() + " " + plain[1], items[5], items[5], None, "",
             " ".join(words(rnd, 20_000)) + " " + items[7], items[9][:len(items[9]) // 2]]
    found = decontamination.find_leaks(table(spark, texts), decontamination.split_items(rows)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(60, 3), (61, 5), (62, 5), (65, 7)]
    assert all(r.score > 0.99 and r.question_overlap == r.answer_overlap == 1 for r in found)
    empty = decontamination.split_items(rows.limit(0))
    assert decontamination.find_leaks(table(spark, texts), empty).count() == 0


def test_context_trees_near_the_entropy_and_baseline_is_exact(spark, monkeypatch):
    """Words are random syllables that end with a fixed chance after each one. A short context
    holds all there is to know about the next byte, and the least possible code length is known."""
    monkeypatch.setattr(context_trees, "MAX_WORDS", 50)  # most words are then looked up by the join
    rnd = random.Random(1)
    parts = ["ba", "lo", "mir", "tes", "un"]

    def word():
        out = rnd.choice(parts)
        while rnd.random() < 0.75:
            out += rnd.choice(parts)
        return out

    texts = [" ".join(word() for _ in range(rnd.randrange(60)))
             for _ in range(1600)] + [None, "", " BA  ba\n", "never-seen"]
    docs = table(spark, texts)
    named = docs.withColumn("known", F.lit("a")).withColumn("runs", F.lit("b"))
    scored = context_trees.score_texts(named, context_trees.fit_corpus(docs.where("doc_id % 4 > 0")))
    assert len(scored.columns) == len(set(scored.columns)) and {"known", "runs", "bits_per_byte"} < set(scored.columns)
    rows = scored.collect()
    assert {(r.known, r.runs) for r in rows} == {("a", "b")}
    for row in rows[:50]:
        coded = len(" ".join((texts[row.doc_id] or "").lower().split()).encode()) + 1
        assert row.bits_per_byte == pytest.approx(-row.score / np.log10(2) / coded)
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = {}
    for i, own in enumerate(tokens):
        for w in own if i % 4 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for row in rows:
        own = tokens[row.doc_id]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
    held = [r for r in rows if r.doc_id % 4 == 0 and r.doc_id < 1600]
    own = [w for r in held for w in tokens[r.doc_id][:-1]]
    sizes = np.array([len(re.findall("|".join(parts), w)) for w in own])
    entropy = (sizes * np.log10(5) - (sizes - 1) * np.log10(0.75) - np.log10(0.25)).sum()
    assert entropy < -sum(r.score for r in held) < 1.1 * entropy


def test_context_tree_probabilities_add_up(spark):
    texts = [b"abra cadabra abracadabra", b"bar bar abba"]
    keys, counts = np.unique(context_trees.read_grams(texts)[0], return_counts=True)
    runs = spark.createDataFrame([(int(k), int(n), False) for k, n in zip(keys, counts)], "key long, n long, asked boolean")
    roots = context_trees.fit_roots(runs)
    for context in (b"abrac", b"zzzzz", b"\n\n\nab"):
        before = int.from_bytes(context, "big") << 8
        asked = spark.createDataFrame([(before | i, 0, True) for i in range(256)], runs.schema)
        logs = [r.log for r in context_trees.run_probabilities(runs.union(asked), roots).collect()]
        assert len(logs) == 256 and (10.0 ** np.array(logs)).sum() == pytest.approx(1, abs=1e-4)


def test_context_trees_keep_every_run(spark, monkeypatch):
    """Scores are those of trees over all byte runs, however few of them the tasks hold."""
    rnd = random.Random(8)
    texts = [" ".join(words(rnd, rnd.randrange(40), 300)) for _ in range(60)] + [None, "", "żółw 😀"]
    docs = table(spark, texts)
    monkeypatch.setattr(context_trees, "MAX_GRAMS", 100)
    monkeypatch.setattr(context_trees, "_WEIGH_AT", 50)
    rows = context_trees.score_texts(docs, context_trees.fit_corpus(docs.where("doc_id % 3 > 0"))).collect()

    coded = [b"\n" * 5 + b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts]
    counts = {}  # of both bits, by context and the bits of the byte before them
    for i, text in enumerate(coded):
        for at in range(5, len(text)) if i % 3 else ():
            for depth, level in np.ndindex(6, 8):
                node = text[at - depth:at], level, text[at] >> 8 - level
                counts.setdefault(node, [0, 0])[text[at] >> 7 - level & 1] += 1
    longer = {}
    for context, *bits in counts:
        if context:
            longer.setdefault((context[1:], *bits), []).append((context, *bits))

    def alone(node):
        zeros, ones = counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def weighted(node):
        if len(node[0]) == 5:
            return alone(node)
        return np.logaddexp(alone(node), sum(map(weighted, longer[node]))) - math.log(2)

    for row in rows:
        text, score = coded[row.doc_id], 0
        for at in range(5, len(text)):
            for level in range(8):
                one, settled, left = 0.5, 0, 1
                for depth in range(6):
                    node = text[at - depth:at], level, text[at] >> 8 - level
                    if node not in counts:
                        break
                    estimate = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
                    one = settled + left * estimate
                    own = math.exp(alone(node) - math.log(2) - weighted(node))
                    settled, left = settled + left * own * estimate, left * (1 - own)
                score += math.log10(one if text[at] >> 7 - level & 1 else 1 - one)
        assert row.score == pytest.approx(score, rel=1e-5)


def test_toxicity_knows_stems_in_new_words(spark):
    """The insults are invented for the test."""
    rnd = random.Random(2)
    texts, labels = [], []
    for i in range(600):
        own, toxic = words(rnd, 60, 900), i % 3 == 0
        if toxic:
            own[rnd.randrange(60)] = rnd.choice(["grobnar", "zulpik"]) + rnd.choice(["", "en", "isch", "er", "ous"])
        texts.append(" ".join(own))
        labels.append(int(toxic))
    docs = table(spark, texts + [None])
    labelled = spark.createDataFrame([*enumerate(labels), (600, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labelled)
    tests = ["w1 w2 Grobnarette! w3", "w1 w2 w3 w4", None, "", "w5 " * 30_000 + "zulpiks"]
    scores = [r.score for r in toxicity.score_toxicity(table(spark, tests), model).orderBy("doc_id").collect()]
    assert min(scores[0], scores[4]) > 0.7 > max(scores[1:4])
    assert toxicity.score_toxicity(table(spark, []), model).count() == 0


def test_toxicity_trains_on_different_texts(spark):
    docs = table(spark, [f"word{i} text" for i in range(200)] * 20)
    seen = [r.text for r in toxicity.training_texts(docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic"), 60).collect()]
    assert len(seen) == len(set(seen)) > 60


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [1, 1]])
def test_toxicity_without_both_classes_rejects_nothing(spark, labels):
    docs = table(spark, ["some text", "more text", "", None])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([*enumerate(labels)], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}


def test_language_sets(spark):
    rnd = random.Random(4)
    syllables = {"xx": ["ka", "to", "mi"], "yy": ["sch", "ung", "erb"], "zz": ["ção", "lhe", "nho"]}
    text = lambda lang, n: " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(text(lang, 40), lang) for lang in syllables for _ in range(20)] + [(None, "xx"), ("ka", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    tests = [text("xx", 5), text("yy", 50) + " " + text("zz", 20), None, "", "12 %% !", text("zz", 30_000)]
    got = language.identify_languages(table(spark, tests), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["xx", "yy", "und", "und", "und", "zz"]
    assert set(got[1].languages) == {"yy", "zz"} and 0.6 < got[1].score < 0.8
    untrained = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify_languages(table(spark, tests), untrained).collect()} == {"und"}


def test_kept_text_digest(spark, sf0001):
    from trafficlens.llm import queries

    rows = {r.doc_id: r for r in queries.documents_without_repeats(spark, sf0001).collect()}
    for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect():
        if rows[r.doc_id].n_removed == 0:
            assert rows[r.doc_id].kept_sha256 == hashlib.sha256(" ".join(r.text.split()).encode()).hexdigest()
