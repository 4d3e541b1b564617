"""Lossless coding of token ids: adaptive context mixing and an entropy coder
(rANS, the range variant of asymmetric numeral systems).

A block of ids is cut into lanes of equal length that are coded side by side,
one id of every lane at a time, and share one model. The model predicts the
next id from the last two ids (order 2), from the last one (order 1) and from
the ids' frequencies (order 0). How much each prediction is trusted depends
on how often it was right lately, and is learned along the way: the coder
first codes which prediction holds, then, if neither guess does, the id by
its frequency. Blocks start afresh, so each can be read alone, and carry a
checksum.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TID2"
_HEADER = "<4sIIIIII"  # magic, ids, lanes, distinct ids, packed ids' bytes, words, crc32
#: Most steps between two refreshes of the frequencies; the first ones follow sooner.
REFRESH = 16
_CONTEXTS = 1 << 18
_U = np.uint64
_WORD = _U(32)
#: Coder states lie between this and 2 ** 64.
_LOW = _U(1 << 32)


class Model:
    """What coder and decoder both know after each step.

    An entry of ``two`` or ``one`` is the id last seen in a context, times
    four, plus how often in a row it was right (up to 3).
    """

    def __init__(self, distinct: int, lanes: int):
        length = distinct.bit_length()
        self.distinct, self.bits = distinct, max(16, min(length + 3, max(22, length + 1)))
        self.mix_bits = 32 - self.bits
        self.two, self.one = np.zeros(_CONTEXTS, np.int64), np.zeros(distinct + 1, np.int64)
        self.last, self.mixed = np.full(lanes, distinct), np.zeros(lanes, np.int64)
        self.counts = np.zeros(distinct, np.int64)
        self.choices = np.tile(np.array([1.0, 0.5, 2.0]), (32, 1))
        self.refresh()

    def refresh(self, cells: np.ndarray | None = None, ids: np.ndarray | None = None) -> None:
        """Take in the steps since the last refresh: their cells (32 times
        the choice, plus the state) and ids."""
        if cells is not None:
            self.choices += np.bincount(cells, minlength=96).reshape(3, 32).T
            self.counts += np.bincount(ids[cells >= 64], minlength=self.distinct)
        spare = (1 << self.bits) - self.distinct
        share = (self.counts * (spare / max(int(self.counts.sum()), 1))).astype(np.int64) + 1
        share[int(share.argmax())] += (1 << self.bits) - int(share.sum())
        self.share, self.start = share.astype(_U), (share.cumsum() - share).astype(_U)
        total = 1 << self.mix_bits
        mix = (self.choices / self.choices.sum(axis=1, keepdims=True) * (total - 3)).astype(np.int64) + 1
        mix[:, 2] += total - mix.sum(axis=1)
        ends = mix.cumsum(axis=1)
        self.mix, self.mix_start = mix.T.astype(_U).ravel(), (ends - mix).T.astype(_U).ravel()
        self.first_end, self.second_end = ends[:, 0].astype(_U), ends[:, 1].astype(_U)

    def look(self) -> np.ndarray:
        """The state that weighs the guesses of both orders."""
        spread = self.last * 2654435
        self.at = (self.mixed + spread + (self.last >> 3)) & (_CONTEXTS - 1)
        self.mixed = self.last * 40503
        self.seen_two, self.seen_one = self.two.take(self.at), self.one.take(self.last)
        self.guess_two, self.guess_one = self.seen_two >> 2, self.seen_one >> 2
        return ((self.seen_two & 3) << 3) + ((self.seen_one & 3) << 1) + (self.guess_two == self.guess_one)

    def learn(self, ids: np.ndarray) -> None:
        fresh = ids << 2
        most = fresh + 3
        self.two[self.at] = np.where(self.guess_two == ids, np.minimum(self.seen_two + 1, most), fresh)
        self.one[self.last] = np.where(self.guess_one == ids, np.minimum(self.seen_one + 1, most), fresh)
        self.last = ids


def _shape(n: int) -> tuple[int, int]:
    lanes = min(4096, max(1, n // 256))
    return lanes, -(-n // lanes)


def _chunks(steps: int) -> list[tuple[int, int]]:
    """First and last step (not included) between refreshes."""
    out, at = [], 0
    while at < steps:
        out.append((at, min(steps, at + min(REFRESH, max(1, at)))))
        at = out[-1][1]
    return out


def _alphabet(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in ascending order, and each id's place among them."""
    top = int(ids.max())
    if top > 4 * len(ids):
        return np.unique(ids, return_inverse=True)
    found = np.zeros(top + 1, bool)
    found[ids] = True
    return np.flatnonzero(found).astype("<u4"), (found.cumsum() - 1).take(ids)


def encode_ids(ids: np.ndarray) -> bytes:
    """One block for the given ids (unsigned, below 2 ** 32)."""
    ids = np.ascontiguousarray(ids, "<u4")
    n, crc = len(ids), zlib.crc32(ids)
    if not n:
        return struct.pack(_HEADER, MAGIC, 0, 0, 0, 0, 0, crc)
    alphabet, places = _alphabet(ids)
    lanes, steps = _shape(n)
    table = np.append(places, np.full(lanes * steps - n, places[-1])).astype(np.int64).reshape(lanes, steps).T.copy()
    model = Model(len(alphabet), lanes)
    # Starts and shares of each step's choice and id; a guessed id takes the whole range.
    start, share = np.zeros((2, steps, lanes), np.uint32), np.zeros((2, steps, lanes), np.uint32)
    cells = np.empty((REFRESH, lanes), np.int64)
    for first, end in _chunks(steps):
        for k in range(first, end):
            now = table[k]
            state = model.look()
            cells[k - first] = state + np.where(model.guess_two == now, 0, 64 - 32 * (model.guess_one == now))
            model.learn(now)
        own, now = cells[: end - first], table[first:end]
        told = own >= 64
        start[0, first:end], share[0, first:end] = model.mix_start.take(own), model.mix.take(own)
        start[1, first:end] = np.where(told, model.start.take(now), _U(0))
        share[1, first:end] = np.where(told, model.share.take(now), _U(1 << model.bits))
        model.refresh(own.ravel(), now.ravel())
    # The coder works backwards, so that the decoder can work forwards.
    code, words = np.full(lanes, _LOW), []
    for k in range(steps - 1, -1, -1):
        mix, own = share[0, k].astype(_U), share[1, k].astype(_U)
        full = np.flatnonzero(code >= (mix * own) << _WORD)
        words.append(code[full].astype("<u4"))
        code[full] >>= _WORD
        for part, size, bits in ((1, own, model.bits), (0, mix, model.mix_bits)):
            times = code // size
            code += (times << _U(bits)) - times * size + start[part, k]
    words.append(code.astype("<u8").view("<u4"))
    body = np.concatenate(words[::-1])
    listed = zlib.compress(np.diff(alphabet, prepend=alphabet.dtype.type(0)).astype("<u4").tobytes(), 1)
    return struct.pack(_HEADER, MAGIC, n, lanes, len(alphabet), len(listed), len(body), crc) + listed + body.tobytes()


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if it is damaged."""
    magic, n, lanes, distinct, listed, size, crc = struct.unpack_from(_HEADER, block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    if not n:
        return np.zeros(0, "<u4")
    at = struct.calcsize(_HEADER)
    alphabet = np.frombuffer(zlib.decompress(block[at : at + listed]), "<u4").cumsum(dtype=np.uint32)
    words = np.frombuffer(block, "<u4", size, at + listed)
    steps, model, used = _shape(n)[1], Model(distinct, lanes), 2 * lanes
    code = words[:used].view("<u8").astype(_U)
    table, cells = np.empty((steps, lanes), np.int64), np.empty((REFRESH, lanes), np.int64)
    bits, mix_bits = _U(model.bits), _U(model.mix_bits)
    low_bits, low_mix_bits = _U((1 << model.bits) - 1), _U((1 << model.mix_bits) - 1)
    for first, end in _chunks(steps):
        id_at = np.repeat(np.arange(distinct, dtype=np.int32), model.share.astype(np.int64))
        for k in range(first, end):
            state = model.look()
            slot = code & low_mix_bits
            choice = (slot >= model.first_end.take(state)).astype(np.int64) + (slot >= model.second_end.take(state))
            cell = cells[k - first] = state + 32 * choice
            code = model.mix.take(cell) * (code >> mix_bits) + slot - model.mix_start.take(cell)
            ids = np.where(choice == 0, model.guess_two, model.guess_one)
            told = np.flatnonzero(choice == 2)
            own = code[told]
            slot = own & low_bits
            found = ids[told] = id_at.take(slot.astype(np.int64))
            code[told] = model.share.take(found) * (own >> bits) + slot - model.start.take(found)
            empty = np.flatnonzero(code < _LOW)
            if used + len(empty) > size:
                raise ValueError("a block of token ids ends too early")
            code[empty] = (code[empty] << _WORD) | words[used : used + len(empty)]
            used += len(empty)
            model.learn(ids)
            table[k] = ids
        model.refresh(cells[: end - first].ravel(), table[first:end].ravel())
    out = alphabet[table.T.ravel()[:n]].astype("<u4")
    if zlib.crc32(out) != crc:
        raise ValueError("checksum of a block of token ids does not match")
    return out
