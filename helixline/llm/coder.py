"""A range coder for token ids that mixes predictions of order 0 to 2.

Each block of ids is coded on its own, from empty statistics, and carries a checksum. A block is cut
into lanes of equal length that advance together, one id each at a time, so numpy does the work of
all at once. They share their statistics, which take in the new ids every few steps.

For every id the coder shares out its range between three predictions, by how often each was right
so far when the first two were as sure as now: the id that followed the previous two ids, the id
that followed the previous one, and all ids by their frequency in the block. Ids that the block
didn't have yet keep a part of the last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 22  # ids in a block at most
_LANES = 4096
_LANE = 512  # ids in a lane at least, if the block has as many
_ID_BITS = 18
MOST_ID = (1 << _ID_BITS) - 1
_PLACES = 20  # bits of the frequencies
_SHARES = 10  # bits of the shares of the three predictions
_PAIRS = 1 << 20  # remembered pairs of previous ids
_LEARN = 8  # steps after which the statistics take in new ids
_COUNT = 128  # steps after which the frequencies do
_WORD = np.uint64(32)
_FULL = np.uint64(1 << 32)

# A follower is an id that came after others, with its trust from 0 to 7 in the three lowest bits. A state tells the
# trust of the followers of order 2 (bits 4 to 6) and 1 (bits 1 to 3) and whether they are the same id (bit 0).
# A case is a state and, from bit 7 on, which prediction was right: 0 for order 2, 1 for order 1, 2 for neither.
_CASE = 7


def _trusts() -> tuple[np.ndarray, np.ndarray]:
    """By order (2, then 1) and case, a follower's next trust, and all bits set if it stays."""
    right, state = np.divmod(np.arange(3 << _CASE, dtype=np.int32), 1 << _CASE)
    trust = np.array([state >> 4, state >> 1 & 7])
    hit = np.array([right == 0, (right == 1) | (right == 0) & (state & 1 == 1)])
    # One that fails loses half its trust, and gives way if there was none to lose.
    stays = hit | (trust > 1)
    return np.where(hit, np.minimum(trust + 1, 7), np.where(stays, trust >> 1, 1)).astype(np.int32), -stays.astype(np.int32)


_NEXT, _STAYS = _trusts()


class _Statistics:
    """What a block's ids so far tell about the next."""

    def __init__(self, most: int):
        self.counts = np.zeros(most + 1, np.int64)
        self.followers = np.full(_PAIRS, -8, np.int32), np.full(most + 1, -8, np.int32)
        self.cases = np.ones((3, 1 << _CASE), np.int64)
        self._share()
        self.count(np.empty(0, np.int32))

    def predict(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids ``before`` and ``last`` are remembered, the ids expected by order 2 and order 1, and the state."""
        pair = (last * np.int32(40503) ^ before * np.int32(30011) >> 3) & np.int32(_PAIRS - 1)
        two, one = self.followers[0].take(pair), self.followers[1].take(last)
        state = (two & 7) << 4 | (one & 7) << 1
        two >>= 3
        one >>= 3
        state |= two == one
        return pair, two, one, state

    def spans(self, case: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the parts of the range, out of 2^(``_SHARES`` + ``_PLACES``), that stand for ``ids``."""
        begin, size, share = (table.take(case) for table in self.shares)
        begin += self.starts.take(ids) * share
        size += self.sizes.take(ids) * share
        return begin.astype(np.uint64), size.astype(np.uint64)

    def learn(self, last: np.ndarray, pair: np.ndarray, two: np.ndarray, one: np.ndarray, case: np.ndarray, ids: np.ndarray) -> None:
        for known, at, guess, trust, stays in zip(self.followers, (pair, last), (two, one), _NEXT, _STAYS, strict=True):
            known[at] = (ids ^ (ids ^ guess) & stays.take(case)) << 3 | trust.take(case)
        self.cases += np.bincount(case.ravel(), minlength=self.cases.size).reshape(3, -1)
        self._share()

    def _share(self) -> None:
        """Share out the range by how often each prediction was right; each has one part of 2^``_SHARES`` at least."""
        ends = np.cumsum(self.cases, 0)
        two, one = ends[:2] * ((1 << _SHARES) - 3) // ends[2] + [[1], [2]]
        none, rest = np.zeros_like(two), (1 << _SHARES) - one
        self.ends = two.astype(np.int32), one.astype(np.int32)
        # By case: the start, the size apart from that of the id's places, and what each of these places counts.
        begins, sizes = np.concatenate([none, two, one]) << _PLACES, np.concatenate([two, one - two, none]) << _PLACES
        self.shares = begins.astype(np.int32), sizes.astype(np.int32), np.concatenate([none, none, rest]).astype(np.int32)

    def count(self, ids: np.ndarray) -> None:
        """Add ``ids`` to the frequencies and give every id its places among 2^``_PLACES``."""
        self.counts += np.bincount(ids.ravel(), minlength=len(self.counts))
        total, distinct = int(self.counts.sum()), np.count_nonzero(self.counts)
        least = max((distinct + 1 << _PLACES) // (total + distinct + 1) // len(self.counts), 1)
        sizes = least + self.counts * ((1 << _PLACES) - least * len(self.counts)) // max(total, 1)
        self.sizes = sizes.astype(np.int32)
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes

    def ids(self) -> np.ndarray:
        """The id at each place."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)


def _spans(steps: int) -> Iterator[tuple[int, int, bool]]:
    """Runs of steps between which the statistics learn, and whether the frequencies do, too."""
    start = 0
    while start < steps:
        stop = min(start + min(max(start, 1), _LEARN), steps)
        yield start, stop, stop % _COUNT == 0 or stop & stop - 1 == 0
        start = stop


def _shape(size: int) -> tuple[int, int]:
    """Steps and lanes of a block; the last lane may be partly empty."""
    steps = -(-size // min(max(size // _LANE, 1), _LANES))
    return steps, -(-size // steps)


def _settled(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose high half is settled, and these halves. Once for each id keeps all widths above 2^32."""
    at = np.flatnonzero(width < _FULL)
    ends, room = low[at], width[at]
    # A range across a border of high halves ends there.
    room = np.minimum(room, _FULL - (ends & (_FULL - np.uint64(1))))
    low[at], width[at] = ends << _WORD, room << _WORD
    return at, ends >> _WORD


def compress(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block of ids, coded; an id above ``MOST_ID`` is an error."""
    if any(len(block) and block.max() > MOST_ID for block in blocks):
        raise ValueError(f"token ids above {MOST_ID} cannot be coded")
    return [_compress(np.asarray(block, "<u4")) for block in blocks]


def _compress(block: np.ndarray) -> bytes:
    most = int(block.max(initial=0))
    head = np.array([len(block), most, zlib.crc32(block.tobytes())], "<u4").tobytes()
    if not len(block):
        return head
    steps, lanes = _shape(len(block))
    # By step and lane, after two steps of zeros.
    ids = np.zeros((steps + 2, lanes), np.int32)
    ids[2:] = np.append(block, np.zeros(steps * lanes - len(block), "<u4")).reshape(lanes, steps).T
    known = _Statistics(most)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    written, at = np.zeros((lanes, steps + 1), "<u4"), np.zeros(lanes, np.int64)
    counted = 0
    for first, stop, count in _spans(steps):
        before, last, own = (ids[first + k : stop + k] for k in range(3))
        pair, two, one, state = known.predict(before, last)
        wrong = two != own
        case = state + (np.add(wrong, wrong & (one != own), dtype=np.int32) << _CASE)
        for begin, size in zip(*known.spans(case, own), strict=True):
            unit = width >> np.uint64(_PLACES + _SHARES)
            low += begin * unit
            np.multiply(size, unit, out=width)
            rows, halves = _settled(low, width)
            written[rows, at[rows]] = halves
            at[rows] += 1
        known.learn(last, pair, two, one, case, own)
        if count:
            known.count(ids[2 + counted : 2 + stop])
            counted = stop
    # The first multiple of 2^32 in the range tells the rest.
    written[np.arange(lanes), at] = (low + (_FULL - np.uint64(1))) >> _WORD
    at += 1
    return head + at.astype("<u4").tobytes() + written[np.arange(steps + 1) < at[:, None]].tobytes()


def expand(coded: list[bytes]) -> list[np.ndarray]:
    """The ids of each coded block; a block that doesn't match its checksum is an error."""
    return [_expand(block) for block in coded]


def _expand(coded: bytes) -> np.ndarray:
    size, most, checksum = np.frombuffer(coded, "<u4", 3).tolist()
    if not size:
        return np.empty(0, "<u4")
    steps, lanes = _shape(size)
    lengths = np.frombuffer(coded, "<u4", lanes, offset=12)
    data = np.zeros((lanes, steps + 3), np.uint32)
    data[np.arange(steps + 3) < lengths[:, None]] = np.frombuffer(coded, "<u4", offset=12 + 4 * lanes)
    # How far the coded number lies above the low end of each range.
    above = data[:, 0].astype(np.uint64) << _WORD | data[:, 1]
    data, at = data.ravel(), np.arange(lanes) * (steps + 3) + 2
    ids = np.zeros((steps + 2, lanes), np.int32)
    known = _Statistics(most)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    places, every, counted = known.ids(), np.arange(lanes, dtype=np.int32), 0
    for first, stop, count in _spans(steps):
        seen = []
        for step in range(first, stop):
            pair, two, one, state = known.predict(ids[step], ids[step + 1])
            unit = width >> np.uint64(_PLACES + _SHARES)
            inside = (above // unit).astype(np.int32)
            end_two, end_one = (ends.take(state) for ends in known.ends)
            share = inside >> _PLACES
            right = np.add(share >= end_two, share >= end_one, dtype=np.int32)
            # Divided as floats, which is exact enough for whole numbers below 2^31, and faster.
            place = (inside - (end_one << _PLACES)) / ((1 << _SHARES) - end_one)
            guesses = np.concatenate([two, one, places.take(place.astype(np.int64), mode="clip")])
            own = ids[step + 2] = guesses.take(right * lanes + every)
            case = state + (right << _CASE)
            begin, part = known.spans(case, own)
            begin *= unit
            low += begin
            above -= begin
            np.multiply(part, unit, out=width)
            rows, _ = _settled(low, width)
            word = at[rows]
            above[rows] = above[rows] << _WORD | data[word]
            at[rows] = word + 1
            seen.append((pair, two, one, case))
        known.learn(ids[first + 1 : stop + 1], *map(np.array, zip(*seen, strict=True)), ids[first + 2 : stop + 2])
        if count:
            known.count(ids[2 + counted : 2 + stop])
            places, counted = known.ids(), stop
    found = np.ascontiguousarray(ids[2:].T).ravel()[:size].astype("<u4")
    if zlib.crc32(found.tobytes()) != checksum:
        raise ValueError("a block of token ids is damaged")
    return found
