"""SentencePiece encoding with spans in the original text, and decoding.

A text is first normalised as the model file says: at every position the
longest prefix that the file's character map knows is replaced, and the byte
it stood at is written down for each byte of the result. The pieces of the
normalised text can so be traced back to the bytes they came from.

No piece of the supported models holds a space behind another character, so a
normalised text is cut there, and a run that was met before isn't encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import id_and_text, map_columns

SPACE = "▁"  # stands for a space in pieces
_CUT = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def character_map(compiled: bytes) -> dict[str, str]:
    """The replacements that a compiled character map holds.

    The map is the size of a double-array trie in bytes, the trie (32-bit
    units, labelled by the bytes of a key) and the replacements, each ended by
    a zero byte. The trie is read level by level.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4), compiled[4 + size :]

    def children(nodes: np.ndarray) -> np.ndarray:
        """Where the children of a node start, before a label is applied."""
        unit = units[nodes]
        return nodes ^ (unit >> 10 << ((unit & 512) >> 6)).astype(np.int64)

    found = {}
    nodes, keys = children(np.zeros(1, np.int64)), [b""]
    labels = np.arange(1, 256)
    while len(nodes):
        targets = nodes[:, None] ^ labels
        inside = targets < len(units)
        parents, at = np.nonzero(inside & (units[np.where(inside, targets, 0)] & 0x800000FF == labels))
        reached = targets[parents, at]
        keys = [keys[p] + bytes((label,)) for p, label in zip(parents.tolist(), labels[at].tolist())]
        nodes = children(reached)
        for k in np.flatnonzero(units[reached] >> 8 & 1).tolist():
            start = int(units[nodes[k]] & 0x7FFFFFFF)
            found[keys[k].decode("utf-8")] = texts[start : texts.index(b"\0", start)].decode("utf-8")
    return found


class PieceEncoder:
    """Pieces and their spans, from a SentencePiece model file."""

    def __init__(self, path: str, remembered: int = 300_000):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        piece = ModelProto.SentencePiece
        if (
            not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix
            or not model.normalizer_spec.escape_whitespaces
            or any(p.type == piece.USER_DEFINED or _CUT.search(p.piece) for p in model.pieces)
        ):
            raise ValueError(f"{path} is no model with byte fallback whose pieces start at spaces")
        rules = model.normalizer_spec
        self.prefixed, self.single_spaces = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.replaced = character_map(rules.precompiled_charsmap)
        #: Lengths of the known prefixes that begin with a character, longest first.
        self.lengths: dict[str, list[int]] = {}
        for first, size in sorted({(key[0], len(key)) for key in self.replaced}, reverse=True):
            self.lengths.setdefault(first, []).append(size)
        self.first = re.compile(f"[{re.escape(''.join(self.lengths))}]") if self.lengths else None
        #: Bytes that each piece takes up in a normalised text.
        self.widths = np.array([1 if p.type == piece.BYTE else len(p.piece.encode("utf-8")) for p in model.pieces])
        rules.Clear()  # what is encoded below is normalised already
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces = "identity", False, False
        self.processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.ids: dict[str, bytes] = {}
        self.remembered = remembered

    def known_prefixes(self, text: str) -> Iterator[tuple[int, int]]:
        """Where the character map applies: the longest prefix it knows, then on
        from its end."""
        match = self.first.search(text) if self.first else None
        while match:
            start = match.start()
            end = next((start + n for n in self.lengths[match[0]] if text[start : start + n] in self.replaced), None)
            if end:
                yield start, end
            match = self.first.search(text, end or start + 1)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the
        original byte where the replaced characters began."""
        parts, origins, at, last = [], [], 0, 0

        def keep(part: str) -> int:
            data = np.frombuffer(part.encode("utf-8"), np.uint8)
            parts.append(data)
            origins.append(at + _character_starts(data))
            return at + len(data)

        for start, end in self.known_prefixes(text):
            at = keep(text[last:start])
            parts.append(np.frombuffer(self.replaced[text[start:end]].encode("utf-8"), np.uint8))
            origins.append(np.full(len(parts[-1]), at))
            at, last = at + len(text[start:end].encode("utf-8")), end
        origins.append([keep(text[last:])])
        data, origin = np.concatenate(parts), np.concatenate(origins)
        blank = data == 32
        if self.single_spaces:
            kept = ~blank
            kept[1:] |= ~blank[:-1]  # the first of several spaces
            inner = np.flatnonzero(~blank)
            if not len(inner):
                return "", origin[:1]
            end = inner[-1] + 1
            kept[: inner[0]], kept[end:] = False, False
            origin = np.append(origin[:-1][kept], origin[end])
            data, blank = data[kept], blank[kept]
        normal = data.tobytes().decode("utf-8").replace(" ", SPACE)
        origin = np.repeat(origin, np.append(np.where(blank, 3, 1), 1))
        if self.prefixed and normal:
            normal, origin = SPACE + normal, np.concatenate([np.full(3, origin[0]), origin])
        return normal, origin

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text the ids of its pieces and the original bytes where each
        starts and ends."""
        normal = [self.normalise(t or "") for t in texts]
        runs = [_CUT.split(n) if n else [] for n, _ in normal]
        if len(self.ids) > self.remembered:
            self.ids = {}
        new = list({run for split in runs for run in split if run not in self.ids})
        for run, ids in zip(new, self.processor.encode(new, num_threads=1) if new else ()):
            self.ids[run] = np.array(ids, "<i4").tobytes()
        out = []
        for split, (_, origin) in zip(runs, normal):
            ids = np.frombuffer(b"".join(map(self.ids.__getitem__, split)), "<i4")
            borders = np.zeros(len(ids) + 1, np.int64)
            np.cumsum(self.widths[ids], out=borders[1:])
            spans = origin[borders].astype(np.int32)
            out.append((ids, spans[:-1], spans[1:]))
        return out


def _character_starts(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, where its character starts."""
    return np.maximum.accumulate(np.where(data & 0xC0 != 0x80, np.arange(len(data)), 0))


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids``, ``starts`` and ``ends`` of every document: the ids
    of its pieces, as the ``sentencepiece`` library gives them, and the UTF-8
    bytes of the text that each piece stands for.

    ``model`` is the path of a model file that every executor can open; it must
    fall back to bytes for unknown characters. Of the pieces of one such
    character, the last has its span and the others are empty, as is a space
    put before the text. NULL and empty texts have no pieces; repeated rows
    each get a row.
    """
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encoder():
        encoder = PieceEncoder(model)

        def columns(ids: list, texts: list) -> list:
            return [ids, *map(list, zip(*encoder.encode(texts)))] if ids else [[]] * 4

        return columns

    return map_columns(rows, encoder, f"doc_id {id_type}, ids array<int>, starts array<int>, ends array<int>", rows=250)


def decode_pieces(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id``, ``ids`` and ``text`` of every row of piece ids; no text for
    NULL, an empty one for no ids."""
    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).cast("array<int>").alias("ids"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def decoder():
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=model)

        def columns(keys: list, ids: list) -> list:
            return [keys, ids, [None if i is None else processor.decode(i) if i else "" for i in ids]]

        return columns

    return map_columns(rows, decoder, f"doc_id {id_type}, ids array<int>, text string", rows=250)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pieces of every document, with digests of their ids and of
    the text they decode to."""
    model = default_model()
    encoded = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    return decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
