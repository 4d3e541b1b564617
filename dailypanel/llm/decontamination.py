"""Benchmark passages in documents, exact or with a few edits.

Benchmark items are cut into short parts that overlap by half, so that any
excerpt of about ninety characters holds a whole one, wherever it begins and
ends. Longer parts beside them find copies whose edits lie so close together
that every short part has too many. If a part of ``m`` characters
occurs with at most ``k`` edits, then at least ``m + 1 - (k + 1) q`` of its
``q``-grams occur unchanged, on diagonals (place in the text minus place in
the part) that differ by at most ``k``. Shared
q-grams are counted in overlapping bands of diagonals, bands that reach the
bound are kept, and banded alignment gives their true edit distance. Items too
short for that are found as they are, between word boundaries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import id_and_text, map_columns

Q = 10
#: Characters of a short part, and the most between the starts of two.
SHORT, STRIDE = 60, 30
#: Least characters of a long part; two of them make two parts.
PART = 100
EDIT_RATE = 0.06
#: Parts aligned in one go.
TOGETHER = 64
#: Characters looked at together; longer texts make larger groups.
GROUP_CHARS = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with every run of other characters than letters
    and digits as one space, and each one's place in ``text``."""
    lower = text.replace("İ", "i").lower()  # the only letter that lower() makes two of
    codes = np.frombuffer(lower.encode("utf-32-le"), np.uint32)
    letter = (codes > 127) | (codes - 48 < 10) | (codes - 97 < 26) | (codes == 0)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    places = np.flatnonzero(keep)
    return np.where(letter, codes, 32).astype(np.uint32)[places], places


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the ``Q``-grams, from hashes of 2, 4 and 8."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    powers = [np.uint64(pow(int(_FACTOR), n, 2**64)) for n in (1, 2, 4)]
    h = codes.astype(np.uint64) + np.uint64(1)
    two = h[:-1] * powers[0] + h[1:]
    four = two[:-2] * powers[1] + two[2:]
    eight = four[:-4] * powers[2] + four[4:]
    ten = eight[: len(codes) - Q + 1] * powers[1] + two[8:]
    return (ten ^ (ten >> np.uint64(29))) * _FACTOR


def edit_distances(parts: list[np.ndarray], text: np.ndarray, lows: np.ndarray, width: int) -> np.ndarray:
    """For each part the fewest edits that turn it into a stretch of ``text``,
    over alignments on the ``width`` diagonals from its entry of ``lows``."""
    steps, lengths = np.arange(width), np.array([len(p) for p in parts])
    longest = int(lengths.max())
    own = np.zeros((len(parts), longest), np.int64)
    for row, part in zip(own, parts):
        row[: len(part)] = part
    at = lows[:, None, None] + np.arange(longest)[:, None] + steps
    # Outside the text nothing is equal; behind the end of a shorter part everything is.
    equal = (at >= 0) & (at < len(text)) & (np.append(text, 0)[at.clip(0, len(text))] == own[:, :, None])
    differs = ~(equal | (np.arange(longest) >= lengths[:, None])[:, :, None])
    best = np.zeros((len(parts), width), np.int64)
    for i in range(longest):
        step = best + differs[:, i]
        step[:, :-1] = np.minimum(step[:, :-1], best[:, 1:] + 1)  # a character of the part is missing in the text
        best = np.minimum.accumulate(step - steps, axis=1) + steps  # the text has a character more
    return best.min(axis=1)


def edit_distance(part: np.ndarray, text: np.ndarray, low: int, high: int) -> int:
    """Fewest edits that turn ``part`` into a stretch of ``text``, over
    alignments whose diagonals lie from ``low`` to ``high``."""
    return int(edit_distances([part], text, np.array([low]), high - low + 1)[0])


def cut(codes: np.ndarray) -> list[np.ndarray]:
    """The long and the short parts of an item."""
    parts = np.array_split(codes, max(1, len(codes) // PART))
    if len(codes) > SHORT:
        last = len(codes) - SHORT
        parts += [codes[at : at + SHORT] for at in np.linspace(0, last, -(-last // STRIDE) + 1).astype(int)]
    return parts


class BenchmarkIndex:
    """The q-grams of all parts of a block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items = [i for i, _ in items]
        self.parts: list[np.ndarray] = []
        owner, grams, part_of, place = [], [], [], []
        #: Items of ``Q`` to ``2 Q - 1`` characters by the hash of their first q-gram.
        self.short: dict[int, list[tuple[int, np.ndarray]]] = {}
        for k, (_, text) in enumerate(items):
            codes = normalised(text)[0]
            codes = codes[1:] if len(codes) and codes[0] == 32 else codes
            codes = codes[:-1] if len(codes) and codes[-1] == 32 else codes
            if Q <= len(codes) < 2 * Q:
                self.short.setdefault(int(gram_hashes(codes)[0]), []).append((k, codes))
            for part in cut(codes):
                if len(part) >= 2 * Q:
                    h = gram_hashes(part)
                    grams.append(h)
                    part_of.append(np.full(len(h), len(self.parts)))
                    place.append(np.arange(len(h)))
                    self.parts.append(part)
                    owner.append(k)
        join = lambda x, kind: np.concatenate(x).astype(kind) if x else np.zeros(0, kind)
        hashes, self.owner = join(grams, np.uint64), np.array(owner, int)
        order = np.argsort(hashes, kind="stable")
        self.part_of, self.place = join(part_of, np.int64)[order], join(place, np.int64)[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True
        lengths = np.array([len(p) for p in self.parts], int)
        self.parts_of_item = np.bincount(self.owner, minlength=len(items))
        self.edits = (lengths * EDIT_RATE).astype(int)
        self.bound = np.maximum(lengths + 1 - (self.edits + 1) * Q, 1)
        #: Bands are twice as wide as their distance, so diagonals that differ by up to this lie in one.
        self.step = self.edits + 1

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part and diagonal of every q-gram that ``codes`` share with a part."""
        h = gram_hashes(codes)
        at = np.flatnonzero(self.maybe[h >> np.uint64(42)])
        if not len(at) or not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = np.minimum(np.searchsorted(self.hashes, h[at]), len(self.hashes) - 1)
        hit = self.hashes[found] == h[at]
        at, found = at[hit], found[hit]
        n = self.count[found]
        row = np.repeat(self.first[found] - np.concatenate([[0], n.cumsum()[:-1]]), n) + np.arange(n.sum())
        return self.part_of[row], np.repeat(at, n) - self.place[row]

    def short_matches(self, codes: np.ndarray) -> dict[int, int]:
        """The short items that stand in ``codes`` as whole words, and where first."""
        found: dict[int, int] = {}
        if not self.short:
            return found
        h, bounded = gram_hashes(codes), np.concatenate([[32], codes, [32]])
        for at in np.flatnonzero(np.isin(h, np.fromiter(self.short, np.uint64))).tolist():
            for k, item in self.short[int(h[at])]:
                around = bounded[at : at + len(item) + 2]
                if k not in found and len(around) == len(item) + 2 and around[0] == around[-1] == 32 and (around[1:-1] == item).all():
                    found[k] = at
        return found

    def matches(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """Part, place in ``codes`` and edit distance of every match."""
        part, diagonal = self.shared(codes)
        if not len(part):
            return []
        band = diagonal // self.step[part]
        span = len(codes) // int(self.step.min()) + PART + 4
        keys = np.concatenate([part * span + band + PART, part * span + band + PART - 1])
        keys, counts = np.unique(keys, return_counts=True)
        keys = keys[counts >= self.bound[keys // span]]
        parts = keys // span
        lows = (keys % span - PART) * self.step[parts]
        out: dict[tuple[int, int], tuple[int, int, int]] = {}
        for first in range(0, len(keys), TOGETHER):
            some = slice(first, first + TOGETHER)
            width = 2 * int(self.step[parts[some]].max())
            distances = edit_distances([self.parts[p] for p in parts[some]], codes, lows[some], width)
            for p, low, distance in zip(parts[some].tolist(), lows[some].tolist(), distances.tolist()):
                if distance <= self.edits[p]:
                    match = (p, max(low, 0), distance)
                    before = out.pop((p, low - int(self.step[p])), match)  # the same place, seen from the band before
                    out[p, low] = min(before, match, key=lambda m: (m[2], m[1]))
        return list(out.values())


def find_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", block_chars: int = 1_500_000) -> DataFrame:
    """One row per document and benchmark item of which it holds a part:
    ``doc_id``, ``item_id``, ``parts_found``, ``parts`` (of the item), ``edits``
    (of the closest part) and ``first_char``, near which the first part starts.

    The benchmark is held against all documents in blocks of about
    ``block_chars`` characters, each small enough to send to every task. Items
    under 20 characters (letters, digits and single spaces) must occur unchanged
    and as whole words; those under 10 would be met by chance and match nothing,
    as do NULL and empty texts. Repeated rows each
    give their matches.
    """
    rows = id_and_text(docs, id_col, text_col)
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((rows, "doc_id"), (items, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, parts_found int, parts int, edits int, first_char long"
    found = None
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).orderBy("item_id", "text")
        part = map_columns(rows, _searcher([(r["item_id"], r["text"]) for r in block.collect()]), schema)
        found = part if found is None else found.union(part)
    return found


def _searcher(items: list[tuple[object, str]]):
    def prepare():
        index = BenchmarkIndex(items)

        def columns(ids: list, texts: list) -> list:
            out = []
            for doc_id, text in zip(ids, texts):
                out += [(doc_id, *m) for m in _item_matches(index, text)]
            return list(zip(*out)) if out else [[]] * 6

        return columns

    return prepare


def _item_matches(index: BenchmarkIndex, text: str | None) -> list[tuple]:
    if not text:
        return []
    codes, places = normalised(text)
    by_item: dict[int, list[tuple[int, int, int]]] = {}
    for part, at, distance in index.matches(codes):
        by_item.setdefault(int(index.owner[part]), []).append((part, at, distance))
    short = [(index.items[k], 1, 1, 0, int(places[at])) for k, at in sorted(index.short_matches(codes).items())]
    return short + [
        (index.items[k], len({p for p, _, _ in m}), int(index.parts_of_item[k]), min(d for _, _, d in m),
         int(places[min(min(a for _, a, _ in m), len(places) - 1)]))
        for k, m in sorted(by_item.items())
    ]


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark(docs, benchmark)
