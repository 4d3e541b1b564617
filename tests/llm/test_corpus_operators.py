"""The corpus operators against plain versions of what they compute."""

from __future__ import annotations

import pickle
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import dailypanel.llm.near_duplicates as near_duplicates_module
from dailypanel.llm import common, components
from dailypanel.llm.components import connected_components
from dailypanel.llm.decontamination import edit_distance, find_benchmark, normalised
from dailypanel.llm.licence_scan import LicenceMatcher, scan_licences
from dailypanel.llm.licence_templates import TEMPLATES
from dailypanel.llm.near_duplicates import near_duplicates
from dailypanel.llm.quality_classifier import features_of, fit_trees, score_quality
from dailypanel.llm.quality_rules import quality_posterior
from dailypanel.llm.repeated_passages import remove_repeated_passages
from dailypanel.llm.source_mixing import mix_sources, random_key, share_out, word_count
from dailypanel.llm.text_statistics import COUNTS, measure
from dailypanel.llm.token_coder import decode_ids, encode_ids
from dailypanel.llm.token_counts import count_tokens
from dailypanel.llm.token_files import read_token_file, write_token_file
from dailypanel.llm.tokenizing import RunEncoder, default_tokenizer
from dailypanel.llm.toxicity import ExampleIndex, ToxicityModel, score_toxicity

from .texts import corpus, prose, table

WORD = re.compile(common.WORD)


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return table(spark, rows).persist()


def by_id(values):
    return sorted(values, key=repr)


def test_text_counts_match_a_plain_count(rows):
    for _, text in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {t for t, n in Counter(triples).items() if n > 1}
        covered = {i + k for i, t in enumerate(triples) if t in often for k in range(3)}
        got = dict(zip(COUNTS, measure(text)))
        assert got["n_words"] == len(words)
        assert got["word_chars"] == sum(map(len, words))
        assert got["n_dup_lines"] == len(lines) - len(set(lines))
        assert got["n_repeat_words"] == len(covered)


def test_rules_tell_junk_from_prose(spark):
    rng = random.Random(3)
    good = [(i, prose(rng, 80)) for i in range(150)]
    junk = [(1000 + i, " ".join(w + "***" for w in prose(rng, 80).split())) for i in range(30)]
    scored = {r["doc_id"]: r["quality"] for r in quality_posterior(table(spark, good + junk)).collect()}
    assert all((scored[i] >= 0.5) == (i < 1000) for i in scored) and len(scored) == 180


def test_components_of_a_chain(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(60, 50), (70, 60), (5, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 1 for k in range(1, 41)}, 50: 50, 60: 50, 70: 50}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    written = []
    keep = components.stored
    monkeypatch.setattr(components, "stored", lambda df, label: written.append(label) or keep(df, label))
    links = [(k, k + 1) for k in range(1000)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == 1001 and {r.component_id for r in found} == {0}
    assert written.count("moves") <= 20


@pytest.mark.parametrize("block", [1024, 3])
def test_near_duplicates_match_all_pairs(docs, rows, block, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", block)  # with 3, most lists are cut
    low = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    sets = []
    for _, text in rows:
        words = WORD.findall(low(text))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, (i, _) in enumerate(rows):
        for b, (j, _) in enumerate(rows[:a]):
            both = len(sets[a] & sets[b])
            if None not in (i, j) and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    want = [(i, len(s), None if i is None else find(i)) for (i, _), s in zip(rows, sets)]
    assert by_id(map(tuple, near_duplicates(docs, width=4).collect())) == by_id(want)


def test_passages_match_a_plain_removal(docs, rows):
    window, first = 8, {}
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - window + 1 if i is not None else 0):
            first[tuple(words[k : k + window])] = min(first.get(tuple(words[k : k + window]), i), i)
    want = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sum(w[2] for w in want) > 100
    assert by_id(map(tuple, remove_repeated_passages(docs, window).collect())) == by_id(want)


def library_ids(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t in rows]


@pytest.mark.parametrize("frequent", [0, 50, 100_000])
def test_token_counts_match_the_library(docs, rows, frequent):
    want = [(i, len((t or "").encode()), len(ids)) for (i, t), ids in zip(rows, library_ids(rows))]
    assert by_id(map(tuple, count_tokens(docs, default_tokenizer(), frequent=frequent).collect())) == by_id(want)


def test_token_files_give_back_the_ids(spark, docs, rows, scratch):
    write_token_file(docs, f"{scratch}/ids", default_tokenizer(), end_id=9)
    got = read_token_file(spark, f"{scratch}/ids", with_ids=True).orderBy("start").collect()
    assert by_id((r["doc_id"], r["ids"]) for r in got) == by_id((i, [*ids, 9]) for (i, _), ids in zip(rows, library_ids(rows)))
    at = 0
    for r in got:
        assert (r["start"], r["n_tokens"]) == (at, len(r["ids"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        at += r["n_tokens"]
    assert [r["doc_id"] for r in got if r["doc_id"] is not None] == sorted(i for i, _ in rows if i is not None)


def test_runs_of_many_texts_give_the_library_ids():
    # Made-up texts that mix white space, marks and letters in every order.
    parts = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aB.,1_é×²日🙂й\u0301\x7f", " ", "  ", "word", "'s", "'re", ",!", "23", "<|endoftext|>"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(4000)] + [None, " \tfirst", "  two", "end \n"]
    encoder = RunEncoder(default_tokenizer())
    runs, before = encoder.runs_of_all(pa.array(["cut off ", *texts, " x"]).slice(1, len(texts)))
    runs = runs.to_pylist()
    known = encoder.encode(set(runs))
    got = [b"".join(known[r] for r in runs[a:b]) for a, b in zip(before, before[1:])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == library_ids(enumerate(texts))


def test_words_are_encoded_once_whatever_follows_them():
    runs, _ = RunEncoder(default_tokenizer()).runs_of_all(pa.array(["one two, two. two\none two;", "two two2"]))
    assert set(runs.to_pylist()) == {"one", " two", "two", ",", ".", "\n", ";", "2"}


def test_coder_stays_near_the_entropy_of_unrelated_ids():
    shares = 1 / np.arange(1, 5001)
    ids = np.random.default_rng(2).choice(5000, 200_000, p=shares / shares.sum())
    seen = np.bincount(ids)[np.unique(ids)] / len(ids)
    assert 8 * len(encode_ids(ids)) < 1.08 * len(ids) * -(seen * np.log2(seen)).sum()


@pytest.mark.parametrize("n, top", [(0, 1), (1, 1), (7, 3), (3000, 2**32), (40_000, 50), (70_000, 60_000)])
def test_coder_round_trip_and_checksum(n, top):
    ids = np.random.default_rng(n).integers(0, top, n)
    block = encode_ids(ids)
    assert (decode_ids(block) == ids).all()
    if n > 100:
        damaged = bytearray(block)
        damaged[-n // 20] ^= 1
        with pytest.raises(ValueError):
            decode_ids(bytes(damaged))


def test_coder_learns():
    assert len(encode_ids(np.tile(np.arange(500), 200))) < 2 * 100_000 / 8


def test_shares_stop_at_their_bound():
    assert share_out([100, 100, 800], [5, 2, 1], 3) == pytest.approx([300, 300, 400])
    assert share_out([0, 10], [1, 1], 3) == pytest.approx([0, 10])
    assert share_out([], [], 3) == []


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(5)
    docs = table(spark, [(i, prose(rng, rng.randint(1, 40))) for i in range(3000)])
    keyed = docs.withColumns({"size": word_count(), "key": random_key("doc_id", "text")})
    mixed = [mix_sources(keyed.repartition(n), "size", "key").collect() for n in (2, 5)]
    assert by_id((r["doc_id"], r["copies"]) for r in mixed[0]) == by_id((r["doc_id"], r["copies"]) for r in mixed[1])
    taken, target = defaultdict(int), {}
    for r in mixed[0]:
        assert r["size"] == len(WORD.findall(r["text"])) and 0 <= r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert len(mixed[0]) == 3000 and len(target) == 4
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)


def test_edit_distance_matches_a_full_table():
    rng = random.Random(8)
    for _ in range(60):
        part = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
        text = [rng.choice("abc") for _ in range(rng.randint(0, 15))]
        row = [0] * (len(text) + 1)
        for a in part:
            new = [row[0] + 1]
            for k, b in enumerate(text):
                new.append(min(row[k] + (a != b), row[k + 1] + 1, new[k] + 1))
            row = new
        codes = [np.array([ord(c) for c in x], np.uint32) for x in (part, text)]
        assert edit_distance(*codes, -len(part), len(text)) == min(row)


def test_benchmark_passages_are_found(spark):
    rng = random.Random(9)
    items = [(k, prose(rng, 45)) for k in range(12)]
    edited = items[1][1].replace(" ", "\n", 5)
    edited = edited[:60] + "x" + edited[60:150] + edited[151:]
    held = {1: items[0][1], 2: edited, 3: items[2][1].upper(), 4: items[3][1]}
    rows = [(k, f"{prose(rng, 50)} {held.get(k, '')} {prose(rng, 50)}") for k in range(60)] + [(90, None), (91, "")]
    benchmark = spark.createDataFrame([*items, (50, None), (51, "short")], "item_id long, text string")
    for block_chars in (4_000_000, 1000):
        found = find_benchmark(table(spark, rows), benchmark, block_chars=block_chars).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 1), (3, 2), (4, 3)}


def test_excerpts_of_benchmark_items_are_found(spark):
    rng = random.Random(12)
    items = [(k, prose(rng, rng.randint(30, 60))) for k in range(40)]
    excerpts = [(k, " ".join(text.split()[cut:-cut])) for k, text in items for cut in (2, 3, 5)]
    excerpts = [(k, text) for k, text in excerpts if len(text) >= 90]
    rows = [(n, f"{prose(rng, 30)} {text} {prose(rng, 30)}") for n, (_, text) in enumerate(excerpts)]
    found = find_benchmark(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(excerpts) > 80 and {(r["doc_id"], r["item_id"]) for r in found} == {(n, k) for n, (k, _) in enumerate(excerpts)}


def test_short_benchmark_items_are_found_as_whole_words(spark):
    # Made-up questions; "Yes, it is." is too short to tell a copy from chance.
    benchmark = spark.createDataFrame([(1, "What is 17 times 23?"), (2, "Yes, it is."), (3, "Name a colour")], "item_id long, text string")
    rows = [(1, "Q: what is 17\ntimes 23"), (2, "what is 17 times 234"), (3, "yes it is"), (4, "Rename a colour. Name a colour!"),
            (5, "name a colours"), (6, None), (7, "What is 17 times 23? What is 17 times 23?")]
    found = {(r["doc_id"], r["item_id"]): r["first_char"] for r in find_benchmark(table(spark, rows), benchmark).collect()}
    assert found == {(1, 1): 3, (4, 3): 17, (7, 1): 0}


def test_capitals_are_lowered_in_every_text():
    text = "İstanbul HOLDS One Item"
    codes, places = normalised(text)
    assert "".join(map(chr, codes)) == "istanbul holds one item" and places.tolist() == list(range(len(text)))
    assert [c for c in map(chr, range(0x110000)) if len(c.lower()) != 1] == ["İ"]


def test_bunched_edits_of_a_benchmark_item_are_found(spark):
    rng = random.Random(13)
    item = "".join(rng.choices("abcdefghij klmnopqr", k=170)).replace("  ", "xy").strip().ljust(170, "z")
    edited = item[:55] + "99999" + item[60:110] + "99999" + item[115:]  # every stretch of 60 characters has 5 edits
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    (found,) = find_benchmark(table(spark, [(5, f"{prose(rng, 30)} {edited} {prose(rng, 30)}")]), benchmark).collect()
    assert (found["doc_id"], found["item_id"]) == (5, 1)


def test_licence_notices(spark):
    rng = random.Random(2)
    matcher = LicenceMatcher()
    for name, text in TEMPLATES:
        (match,) = matcher.find(f"{prose(rng, 30)}\n{text}\n{prose(rng, 30)}")
        assert match[0] == name and match[1] == 1 and match[2] == 30
    rows = [(1, "All of this was released\nunder  the MIT license!"), (2, "the license of the software"), (3, None), (4, "")]
    (found,) = scan_licences(table(spark, rows)).collect()
    assert (found["doc_id"], found["licence"]) == (1, "MIT")


@pytest.mark.parametrize("licence, notice", [
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    )),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-3.0", "licensed under the Creative Commons Attribution-Noncommercial-Share Alike 3.0 Unported License"),
    *((licence, f"This file is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public "
       f"License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any "
       "later version.") for licence, name, version in (
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
    )),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
])
def test_licences_of_a_family_are_told_apart(licence, notice):
    rng = random.Random(4)
    assert [m[0] for m in LicenceMatcher().find(f"{prose(rng, 30)} {notice} {prose(rng, 30)}")] == [licence]


def test_nearest_examples_match_a_full_search():
    rng = np.random.default_rng(4)
    vectors = rng.random((300, 12)) * (rng.random((300, 12)) < 0.3)
    vectors = vectors[vectors.any(axis=1)]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    sparse = [(np.flatnonzero(v), v[v > 0]) for v in vectors]
    index = ExampleIndex(sparse, np.ones(len(vectors)), np.zeros(len(vectors)), list(range(len(vectors))), terms=12, k=7, block=16)
    for query, (terms, weights) in zip(vectors[:60], sparse):
        at, cosine = index.nearest(terms, weights)
        assert cosine == pytest.approx(np.sort(vectors @ query)[::-1][: len(cosine)]) and len(cosine) == 7
        assert vectors[[index.names[i] for i in at]] @ query == pytest.approx(cosine)


def test_a_model_takes_few_bytes_per_word_of_its_examples():
    rng = np.random.default_rng(5)
    examples = [(np.sort(rng.choice(20_000, 100, replace=False)), np.ones(100, int)) for _ in range(1_000)]
    terms = pa.array([b"term %d" % i for i in range(20_000)])
    model = ToxicityModel(terms, np.ones(20_000), examples, np.arange(1_000) % 2.0, list(range(1_000)))
    assert len(pickle.dumps(model)) < 36 * 100 * 1_000
    assert pickle.loads(pickle.dumps(model)).score("Term 7 term 8")[1] == model.score("Term 7 term 8")[1]


def test_toxic_texts_are_told_apart(spark):
    # "fool" and "oaf" are the insults of this made-up corpus.
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        rows.append((i, prose(rng, 40) + (f" you {rng.choice(['Fool', 'oaf'])}! {prose(rng, 20)}" if toxic else "")))
        labels.append((i, int(toxic)))
    rows += [(900, None), (901, "")]
    known = spark.createDataFrame([*labels[:300], (None, 1), (5, None)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in score_toxicity(table(spark, rows), known).collect()}
    assert len(scored) == 402 and scored[900]["score"] < 0.5
    assert all((scored[i]["score"] >= 0.5) == bool(y) for i, y in labels[300:])
    assert all(e % 5 == 0 for e in scored[395]["example_ids"])


def test_trees_score_rows_they_were_not_fitted_on(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 60) if i % 3 else " | ".join(prose(rng, 60).split())) for i in range(600)] + [(900, None)]
    known = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (4, None)], "doc_id long, quality int")
    scored = {r["doc_id"]: r["score"] for r in score_quality(table(spark, rows), known).collect()}
    assert len(scored) == 601 and 0 <= scored[900] <= 1
    assert sum((scored[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)) >= 196


def test_no_labels_give_one_half():
    trees = fit_trees(np.zeros((0, 14)), np.zeros(0))
    assert trees.probability(features_of(np.zeros((2, len(COUNTS))))) == pytest.approx([0.5, 0.5])


def test_empty_tables_stay_empty(spark, scratch):
    none = table(spark, corpus()).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    keyed = none.withColumns({"size": word_count(), "key": random_key("doc_id", "text")})
    write_token_file(none, f"{scratch}/none", default_tokenizer())
    for result in (
        quality_posterior(none), near_duplicates(none), scan_licences(none), score_quality(none, labels),
        count_tokens(none, default_tokenizer()), find_benchmark(none, benchmark), remove_repeated_passages(none),
        mix_sources(keyed, "size", "key"), read_token_file(spark, f"{scratch}/none"), score_toxicity(none, labels),
    ):
        assert result.count() == 0
