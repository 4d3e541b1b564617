"""Encoding texts with byte-level BPE tokenizer files, run by run.

A byte-level tokenizer never joins a space that precedes another character
with what stands before it. Texts can therefore be cut there, and each
distinct run needs encoding only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

_CUT = re.compile(r"(?= \S)")
_LETTERS = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0400-\u0481"
#: Lines that hold one word with at most a space before it.
_WORDS = re.compile(f"^ ?[{_LETTERS}]+$", re.MULTILINE)


def _byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(others)}


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class RunEncoder:
    """Token ids of text runs, from a ``tokenizers`` file."""

    def __init__(self, path: str, joined: int = 256):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer, self.joined = Tokenizer.from_file(path), joined
        splitter = self.tokenizer.pre_tokenizer
        if not isinstance(splitter, ByteLevel) or not splitter.use_regex or self.tokenizer.normalizer:
            raise ValueError(f"{path} is not a plain byte-level tokenizer; its texts can't be cut at spaces")
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The model takes words as they are, without the search for pre-tokens, if it knows
        # every byte and no added token can be part of a word.
        vocabulary, symbols = self.tokenizer.get_vocab(with_added_tokens=False), _byte_symbols()
        apart = all(re.search(f"[^ {_LETTERS}]", s) for s in self.special)
        self.knows_words = apart and vocabulary.keys() >= set(symbols.values())
        self.symbols = np.array([10 if b == 10 else ord(symbols[b]) for b in range(256)], "<u4")
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = CharDelimiterSplit("\n")
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def runs(self, text: str | None) -> list[str]:
        """The runs of a text, which joined give the text. A text that holds
        an added token's string stays whole, as the tokenizer takes that string
        out before it splits."""
        if not text:
            return []
        if any(s in text for s in self.special):
            return [text]
        return _CUT.split(text)

    def runs_of_all(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """The runs of many texts in one array, and how many stand before each
        text and in all.

        Texts are also cut around a line break before a visible character, and
        between an ASCII letter and a digit or punctuation mark, where the
        tokenizer always cuts. White space beyond ASCII is left in its run.
        """
        texts = texts.fill_null("").cast(pa.string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, "<i4")[texts.offset : texts.offset + len(texts) + 1]
        codes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        places = offsets - offsets[0]
        cut = np.zeros(len(codes) + 1, bool)
        # In UTF-8, white space beyond ASCII starts with one of these four bytes.
        visible = (codes > 32) & (codes != 0xC2) & (codes != 0xE1) & (codes != 0xE2) & (codes != 0xE3)
        line_break = codes == 10
        cut[:-2] = ((codes == 32) | line_break)[:-1] & visible[1:]
        cut[places[1:] - 1] = False  # what follows there is another text
        letter = ((codes | 32) - np.uint8(97)) < 26
        mark = visible & (codes < 127) & ~letter
        cut[1:-1] |= (letter[:-1] & mark[1:]) | (line_break[:-1] & visible[1:])
        for found in re.finditer(b"|".join(re.escape(s.encode()) for s in self.special) or b"(?!)", codes):
            text = places.searchsorted(found.start(), "right")
            cut[places[text - 1] : places[text]] = False
        cut[places] = True
        bounds = np.flatnonzero(cut)
        runs = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer((bounds + offsets[0]).astype("<i4")), data)
        return runs, bounds.searchsorted(places)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Like ``encode``, for runs that are one word each."""
        codes = np.frombuffer("\n".join([*words, ""]).encode(), np.uint8)
        ends = np.flatnonzero(codes == 10)
        shown = self.symbols[codes].tobytes().decode("utf-32-le")
        bounds = [0, *(ends[self.joined - 1 :: self.joined] + 1).tolist(), len(shown)]
        coded = self.words.encode_batch_fast([shown[a:b] for a, b in zip(bounds, bounds[1:])], add_special_tokens=False)
        ids = np.concatenate([np.array(c.ids, "<u4") for c in coded])
        # A word's tokens have as many bytes as the word.
        last = self.token_bytes[ids].cumsum().searchsorted(ends - np.arange(len(ends)))
        cuts, data = [0, *(4 * last + 4).tolist()], ids.tobytes()
        return {word: data[a:b] for word, a, b in zip(words, cuts, cuts[1:])}

    def encode(self, runs: Iterable[str]) -> dict[str, bytes]:
        """Each run's ids as little-endian unsigned 32-bit integers."""
        runs = list(runs)
        words = _WORDS.findall("\n".join(runs)) if self.knows_words else []
        out = self._encode_words(words) if words else {}
        simple: list[str] = []
        for run in runs:
            if run in out:
                continue
            first = run[1:2] if run[:1] == " " else run[:1]
            plain = first and not first.isspace() and not run[-1:].isspace() and "\n" not in run
            if plain and not any(s in run for s in self.special):
                simple.append(run)
            else:
                out[run] = np.array(self.tokenizer.encode(run, add_special_tokens=False).ids, "<u4").tobytes()
        # A line break between two such runs becomes a token of its own and marks where one ends.
        groups = [simple[i : i + self.joined] for i in range(0, len(simple), self.joined)]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast(["\n".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array([*coded.ids, self.line_break], "<u4")
            ends = (4 * np.flatnonzero(ids == self.line_break)).tolist()
            data, at = ids.tobytes(), 0
            for run, end in zip(group, ends, strict=True):
                out[run], at = data[at:end], end + 4
        return out
