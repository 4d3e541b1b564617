"""Licence notices in texts, found by the Dice coefficient of word bigrams.

Text and licence templates are reduced to lower-case words. A passage
matches a template if twice the bigrams they share, over the bigrams both
have, reaches the threshold. Two bounds on size spare most comparisons: a
template is skipped for a text whose words cannot supply enough shared
bigrams, and a passage is skipped if it is too long or too short to reach the
threshold.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from .common import id_and_text, map_columns, plain_words
from .licence_templates import TEMPLATES


class LicenceMatcher:
    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.85):
        self.threshold = threshold
        self.names = [name for name, _ in templates]
        texts = [plain_words(text) for _, text in templates]
        self.bigrams = [Counter(zip(w, w[1:])) for w in texts]
        self.any_bigram = frozenset().union(*self.bigrams)
        self.sizes = [len(w) - 1 for w in texts]
        self.places = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
        self.known = frozenset(self.places)
        self.first = np.array([self.places[w] for t in texts for w in t[:-1]])
        self.second = np.array([self.places[w] for t in texts for w in t[1:]])
        self.starts = np.cumsum([0, *self.sizes[:-1]])
        #: Sharing fewer bigrams than this rules the template out, as a passage
        #: has at least the bigrams it shares.
        self.least = np.array([n * threshold / (2 - threshold) for n in self.sizes])

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Licence, Dice coefficient, first word and number of words of every
        match; of overlapping matches the best one (then the longest, the
        first) stays."""
        words = plain_words(text)
        seen = np.zeros(len(self.places), bool)
        seen[[self.places[w] for w in self.known.intersection(words)]] = True
        possible = np.add.reduceat((seen[self.first] & seen[self.second]).astype(int), self.starts)
        candidates = np.flatnonzero(possible >= self.least).tolist()
        if not candidates:
            return []
        pairs = {i: pair for i, pair in enumerate(zip(words, words[1:])) if pair in self.any_bigram}
        found = []
        for t in candidates:
            found += self._passages(pairs, t)
        kept: list[tuple[float, int, int, int]] = []
        for match in sorted(found, key=lambda m: (-m[0], -m[2], m[1], m[3])):
            if all(match[1] + match[2] <= k[1] or k[1] + k[2] <= match[1] for k in kept):
                kept.append(match)
        return [(self.names[t], dice, at, n) for dice, at, n, t in sorted(kept, key=lambda m: m[1])]

    def _passages(self, pairs: dict[int, tuple[bytes, bytes]], t: int) -> list[tuple[float, int, int, int]]:
        """The best passage that starts at each shared bigram, if it reaches
        the threshold: (dice, first word, words, template)."""
        template, size, least = self.bigrams[t], self.sizes[t], self.least[t]
        longest = size * (2 - self.threshold) / self.threshold
        hits = [i for i, pair in pairs.items() if pair in template]
        out = []
        for k, start in enumerate(hits):
            end = bisect_right(hits, start + longest - 1, k)
            if end - k < least:
                continue
            left, shared, best = dict(template), 0, (0.0, 0)
            for i in hits[k:end]:
                if left[pairs[i]] > 0:
                    left[pairs[i]] -= 1
                    shared += 1
                best = max(best, (2 * shared / (size + i - start + 1), i - start + 2))
            if best[0] >= self.threshold:
                out.append((best[0], start, best[1], t))
        return out


def scan_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.85,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice found: ``doc_id``, ``licence``, ``dice``,
    and the passage as ``first_word`` and ``n_words``.

    Texts without a notice, empty and NULL ones included, give no row;
    repeated rows each give theirs.
    """
    rows = id_and_text(docs, id_col, text_col)
    matcher = LicenceMatcher(templates, threshold)

    def scanner():
        def columns(ids: list, texts: list) -> list:
            found = [(i, *m) for i, t in zip(ids, texts) for m in matcher.find(t)]
            return list(zip(*found)) if found else [[]] * 5

        return columns

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_columns(rows, scanner, f"doc_id {id_type}, licence string, dice double, first_word long, n_words long")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
