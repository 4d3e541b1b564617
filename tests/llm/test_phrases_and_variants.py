"""Phrases and spelling variants against plain versions of what they compute."""

from __future__ import annotations

import random
import re
from collections import Counter

from dailypanel.llm.common import map_columns
from dailypanel.llm.phrase_mining import WINDOWED_BYTES, mine_phrases
from dailypanel.llm.spelling_variants import group_variants, word_frequencies

from .texts import corpus, table

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrases(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts: Counter = Counter()
    total: Counter = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOW)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                counts.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    found = {p: f for p, f in counts.items() if len(p) > 2 and f >= least}
    longer: dict = {}
    for (lang, *words), f in found.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    longer[(lang, *words[i:j])] = max(longer.get((lang, *words[i:j]), 0), f)
    out = []
    for (lang, *words), a in found.items():
        if longer.get((lang, *words), 0) < a:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            out.append((lang, -score, -a, " ".join(words).encode(), *cuts[k], total[lang]))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(out):
        rank[lang] += 1
        if rank[lang] <= best:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, n, -score))
    return ranked


def phrase_table(spark, rows):
    return spark.createDataFrame([(x, t, "x", 1) for x, t in rows], "lang string, text string, w1 string, n long").repartition(3)


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(5)
    vocabulary = ["new", "York", "city", "of", "the", "état", "日本", "a\x00", "a", "\xa0b", "the", "of"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", "\t", "\n", ". "]) for _ in range(60))) for _ in range(120)]
    rows += [("en", "once in a blue moon"), ("en", "Once in a Blue moon!")] * 6 + [("en", None), ("de", ""), (None, " .,\n"), ("de", "einmal")]
    for least, best in ((10, 2000), (6, 7)):
        got = sorted(map(tuple, mine_phrases(phrase_table(spark, rows), least=least, best=best).collect()))
        assert got == phrases(rows, least, best) and len(got) > 15
    # A map too small for the pairs changes nothing.
    got = mine_phrases(phrase_table(spark, rows), least=10, most_bits=5).collect()
    assert sorted(map(tuple, got)) == phrases(rows, 10, 2000)


def test_no_texts_give_no_phrases(spark):
    assert mine_phrases(phrase_table(spark, [("en", None), (None, "")])).collect() == []
    assert mine_phrases(phrase_table(spark, [("en", "a b")]).limit(0)).collect() == []


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def variants(counts: dict[str, int], letters: int, times: int) -> list[tuple]:
    kept = {w: n for w, n in counts.items() if len(w) >= letters and n >= times}
    near = {w: [v for v in kept if abs(len(v) - len(w)) < 2 and distance(v, w) == 1] for w in kept}
    best = {w: min(found, key=lambda v: (-kept[v], v), default=None) for w, found in near.items()}
    form = {w: v if v and kept[v] >= 2 * kept[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return sorted((w, n, len(near[w]), form[w] or "", kept.get(form[w], 0), root(w)) for w, n in kept.items())


def test_word_frequencies_match_a_plain_count(spark):
    rows = corpus()
    want = Counter(w.translate(LOW) for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert dict(map(tuple, word_frequencies(table(spark, rows)).collect())) == want


def test_variants_match_all_pairs(spark):
    rng = random.Random(2)
    counts = {}
    for _ in range(60):  # long chains of forms, words of the same letters, repeated letters, accents
        word = "".join(rng.choices("abeéÿ", k=rng.randint(4, 9)))
        for step in range(rng.randint(1, 7)):
            counts[word] = 3 * 2**step + rng.randint(0, 1)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "éb", "x"]) + word[at + 1 :]
    frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, letters string")
    got = [(r.word, r.n, r.n_near, r.form or "", r.form_n or 0, r.root) for r in group_variants(frame).collect()]
    assert sorted(got) == variants(counts, 5, 3) and sum(g[3] > "" for g in got) > 40
    assert group_variants(frame.limit(0)).collect() == []


def test_long_texts_come_few_at_a_time(spark):
    rows = spark.range(0, 64, 1, 1).selectExpr("repeat('word ', 20000) AS text")
    sizes = map_columns(
        rows, lambda: lambda texts: [[len(texts)], [sum(map(len, texts))]], "texts long, size long", most_bytes=WINDOWED_BYTES
    ).collect()
    assert sum(r["texts"] for r in sizes) == 64
    assert max(r["size"] for r in sizes) <= WINDOWED_BYTES
