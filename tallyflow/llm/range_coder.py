"""A context-mixing range coder for token ids that codes many blocks side by side.

Three predictions are mixed for every id: how frequent each id is (order 0), and
the id that mostly follows the last one (order 1) and the last two (order 2).
The more often an id's predicted successor held, the more it weighs.  A call
learns its predictions from all its ids and stores them before the blocks, which
then decode independently of each other.  Coding is sequential within a block, so
all blocks advance together, one id at a time, as numpy arrays.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024
_ID_BITS = 17
#: Ids must be below this.
MAX_ID = 1 << _ID_BITS
#: The mixed predictions share out 2 to this power; frequencies alone add up to ``MAX_ID``.
_SCALE = 23
#: Slots for the ids that follow two others, as a power of two.
_SLOT_BITS = 18
#: A successor is stored if it was right this often, as fewer hits save less than it takes.
_LEAST_HITS = 6
#: Steps whose places in the range are looked up together.
_ROUND = 8
_WORD = np.uint64(32)
_FULL_SPAN = np.iinfo(np.uint64).max
_HEADER = struct.Struct("<4sIII")
_MAGIC = b"TID3"


def _weights() -> np.ndarray:
    """Shares of orders 0, 1 and 2 by how sure order 1 (low four bits) and order 2 (high four bits) are, in sixteenths.

    The share of order 0 is given for one unit of frequency.
    """
    sure = np.where(np.arange(16) > 0, (np.arange(16) + 0.5) / 16, 0)
    two, one = (x.reshape(-1) for x in np.meshgrid(sure, sure, indexing="ij"))
    one = one * (1 - two)
    rest = np.maximum(1, np.rint((1 - one - two) * (1 << _SCALE - _ID_BITS))).astype(np.int32)
    left = (1 << _SCALE) - (rest << _ID_BITS)
    first = (left * one / np.maximum(one + two, 1e-9)).astype(np.int32)
    return np.array([rest, first, left - first])


_REST, _ONE, _TWO = _weights()


def _slots(last: np.ndarray, before_last: np.ndarray) -> np.ndarray:
    """Where the successor of two ids is kept."""
    mixed = last.view(np.uint32) * np.uint32(0x9E3779B1) + before_last.view(np.uint32) * np.uint32(0x85EBCA6B)
    return (mixed >> np.uint32(32 - _SLOT_BITS)).view(np.int32)


def _successors(contexts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts with a frequent successor, that successor, and how often it held, in sixteenths."""
    pairs = (contexts.astype(np.int64) << _ID_BITS | ranks).reshape(-1)
    pairs.sort()
    begins = np.append(np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])), len(pairs))
    times = np.diff(begins)
    often = np.flatnonzero(times >= _LEAST_HITS)
    frequent = pairs[begins[often]]
    context, at = np.unique(frequent >> _ID_BITS, return_index=True)
    best = np.maximum.reduceat(times[often] << _ID_BITS | frequent & MAX_ID - 1, at)
    total = np.diff(np.searchsorted(pairs, [context << _ID_BITS, context + 1 << _ID_BITS]), axis=0)[0]
    sure = (best >> _ID_BITS) * 16 // (total + 1)
    keep = sure > 0
    return context[keep], best[keep] & MAX_ID - 1, sure[keep]


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts above zero scaled to whole numbers above zero that add up to ``MAX_ID``."""
    scale = MAX_ID / counts.sum()
    while (shares := np.maximum(1, counts * scale).astype(np.int64)).sum() > MAX_ID:
        scale *= 0.99
    shares[counts.argmax()] += MAX_ID - shares.sum()
    return shares


def _take(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``table[at]`` without the check for places outside."""
    return table.take(at, mode="clip")


class _Predictions:
    """Each id's place in the coder's range, by the two ids before it.  Ids are ranks among those that occur."""

    def __init__(self, shares: np.ndarray, after_one: tuple, after_two: tuple):
        self.shares, self.starts = shares.astype(np.int32), (np.cumsum(shares) - shares).astype(np.int32)
        self.ranks = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
        self.after_one = self._expected(len(shares), 1, *after_one)
        self.after_two = self._expected(1 << _SLOT_BITS, 16, *after_two)

    def _expected(self, size: int, unit: int, contexts: np.ndarray, ranks: np.ndarray, sure: np.ndarray) -> np.ndarray:
        """For each context, where its successor starts by frequency alone, then eight bits for its row of weights."""
        table = np.zeros(size, np.int32)
        table[contexts] = self.starts[ranks] << 8 | sure * unit
        return table

    def mix(self, last: np.ndarray, before_last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where the expected successors start, and the shares of the three orders."""
        one, two = _take(self.after_one, last), _take(self.after_two, _slots(last, before_last))
        row = ((one | two) & 255).astype(np.intp)
        return one >> 8, two >> 8, _take(_REST, row), _take(_ONE, row), _take(_TWO, row)

    def place(self, ranks: np.ndarray, mixed: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' parts of the range start, and how large they are."""
        first, second, rest, one, two = mixed
        start = _take(self.starts, ranks)
        return (
            (start * rest + one * (first < start) + two * (second < start)).astype(np.uint64),
            (_take(self.shares, ranks) * rest + one * (first == start) + two * (second == start)).astype(np.uint64),
        )

    def find(self, target: np.ndarray, mixed: tuple[np.ndarray, ...]) -> np.ndarray:
        """The ids whose parts of the range hold ``target``: without the successors' shares, frequencies are left."""
        first, second, rest, one, two = mixed
        target = target - np.minimum(np.maximum(target - second * rest - one * (first < second), 0), two)
        target -= np.minimum(np.maximum(target - first * rest, 0), one)
        return _take(self.ranks, np.divide(target, rest, dtype=np.float32).astype(np.intp))


def _pack(columns: list[np.ndarray]) -> bytes:
    sizes = np.array([len(column) for column in columns], "<u4").tobytes()
    return zlib.compress(sizes + b"".join(
        column.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for column in columns), 1)


def _unpack(data: bytes, columns: int) -> list[np.ndarray]:
    raw = np.frombuffer(zlib.decompress(data), np.uint8)
    ends = np.cumsum(raw[:4 * columns].view("<u4"), dtype=np.int64)[:-1] * 4
    return [np.ascontiguousarray(part.reshape(4, -1).T).view("<u4").reshape(-1).astype(np.int64)
            for part in np.split(raw[4 * columns:], ends)]


def encode(ids: np.ndarray) -> bytes:
    """Any number of ids as one self-contained byte string."""
    ids = np.asarray(ids, np.uint32)
    if not len(ids):
        return _HEADER.pack(_MAGIC, 0, 0, 0)
    if ids.max() >= MAX_ID:
        raise ValueError(f"token ids must be below {MAX_ID}")
    blocks, steps = -(-len(ids) // BLOCK_IDS), min(len(ids), BLOCK_IDS)
    counts = np.bincount(ids)
    seen = np.flatnonzero(counts)
    padded = np.zeros(blocks * BLOCK_IDS, np.int32)
    padded[:len(ids)] = (np.cumsum(counts > 0) - 1)[ids]
    # Two steps before the first are there to be looked back on.
    history = np.zeros((steps + 2, blocks), np.int32)
    history[2:] = padded.reshape(blocks, BLOCK_IDS)[:, :steps].T
    del padded
    before_last, last, ranks = history[:-2], history[1:-1], history[2:]
    learned = [_frequencies(counts[seen]), *_successors(last, ranks), *_successors(_slots(last, before_last), ranks)]
    packed = _pack([np.diff(seen, prepend=0), *learned])
    predictions = _Predictions(learned[0], learned[1:4], learned[4:])

    low, span = np.zeros(blocks, np.uint64), np.full(blocks, _FULL_SPAN)
    out, used = np.zeros((blocks, steps + 4), np.uint32), np.zeros(blocks, np.int64)
    for begin in range(0, steps, _ROUND):
        now = slice(begin, begin + _ROUND)
        for start, share in zip(*predictions.place(ranks[now], predictions.mix(last[now], before_last[now]))):
            span >>= np.uint64(_SCALE)
            start *= span
            span *= share
            low += start
            carried, back = np.flatnonzero(low < start), 1
            while len(carried):  # an overflow adds one to the word written last, and so on
                out[carried, used[carried] - back] += np.uint32(1)
                carried = carried[out[carried, used[carried] - back] == 0]
                back += 1
            full = np.flatnonzero(span <= np.uint64(0xFFFFFFFF))
            out[full, used[full]] = low[full] >> _WORD
            used[full] += 1
            low[full] <<= _WORD
            span[full] <<= _WORD
    for _ in range(2):
        out[np.arange(blocks), used] = low >> _WORD
        used += 1
        low <<= _WORD

    sums = [zlib.crc32(ids[i:i + BLOCK_IDS].tobytes()) for i in range(0, len(ids), BLOCK_IDS)]
    table = np.array([used, sums], "<u4").T.tobytes()
    return b"".join([_HEADER.pack(_MAGIC, len(ids), len(packed), zlib.crc32(packed)), packed, table,
                     out[np.arange(out.shape[1]) < used[:, None]].tobytes()])


def decode(data: bytes) -> np.ndarray:
    """The ids that :func:`encode` was given; a damaged block raises ``ValueError``."""
    magic, n_ids, size, check = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a token id segment")
    if not n_ids:
        return np.zeros(0, np.uint32)
    packed = data[_HEADER.size:_HEADER.size + size]
    if zlib.crc32(packed) != check:
        raise ValueError("the predictions of a token id segment are damaged")
    gaps, shares, *successors = _unpack(packed, 8)
    predictions = _Predictions(shares, successors[:3], successors[3:])
    blocks, steps = -(-n_ids // BLOCK_IDS), min(n_ids, BLOCK_IDS)
    used, checks = np.frombuffer(data, "<u4", 2 * blocks, _HEADER.size + size).reshape(-1, 2).T
    words = np.frombuffer(data, "<u4", offset=_HEADER.size + size + 8 * blocks).copy()  # aligned, for fast look-ups
    if len(words) != used.sum():
        raise ValueError("token id segment is cut short")
    read = np.cumsum(used, dtype=np.int64) - used
    code = (words[read].astype(np.uint64) << _WORD) | words[read + 1]
    read += 2

    span = np.full(blocks, _FULL_SPAN)
    before_last = last = np.zeros(blocks, np.int32)
    by_step = np.zeros((BLOCK_IDS, blocks), np.uint32)
    seen = np.cumsum(gaps).astype(np.uint32)
    for step in range(steps):
        mixed = predictions.mix(last, before_last)
        span >>= np.uint64(_SCALE)
        # Damaged data may point beyond the range; the checksum tells later.
        target = np.minimum(code // span, np.uint64((1 << _SCALE) - 1)).astype(np.int32)
        before_last, last = last, predictions.find(target, mixed)
        start, share = predictions.place(last, mixed)
        code -= span * start
        span *= share
        seen.take(last, out=by_step[step], mode="clip")
        low = np.flatnonzero(span <= np.uint64(0xFFFFFFFF))
        code[low] = (code[low] << _WORD) | words.take(read[low], mode="clip")
        read[low] += 1
        span[low] <<= _WORD
    ids = np.ascontiguousarray(by_step.T).reshape(-1)[:n_ids]
    for block, check in enumerate(checks):
        if zlib.crc32(ids[block * BLOCK_IDS:(block + 1) * BLOCK_IDS].tobytes()) != check:
            raise ValueError(f"block {block} of a token id segment is damaged")
    return ids
