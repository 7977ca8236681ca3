"""Adaptive range coder for token ids that codes many blocks side by side.

Ids are first replaced by their rank in frequency, from a list that all blocks of a
call share.  A token is then told to be, or not to be, the one that followed the same
two tokens (or the same one token) last time; how likely that is, is mixed from three
adaptive estimates.  Any other token is coded as the magnitude of its rank, by
adaptive frequencies in the context of the magnitude before.  The bits below the
leading one are as good as random and follow the coded part as they are.  Every block
starts from the same state and can be read without the others.  All arithmetic is on
integers, so every machine decodes what any other has written.
"""

from __future__ import annotations

import struct
import zlib
from decimal import Decimal

import numpy as np

MAGIC = b"TKB2"
#: Magic, number of tokens, checksum of their ids, bytes of the arithmetic code.
HEADER = struct.Struct("<4sIII")
BLOCK_TOKENS = 1024
#: Blocks coded side by side; their models take about 3 kB each.
LANES = 8192
#: Ids have up to this many bits.
ID_BITS = 24
_FREQ_BITS, _FLAG_BITS = 14, 12
_TOTAL, _PLACES = 1 << _FREQ_BITS, np.int64(1 << _FREQ_BITS + _FLAG_BITS)
_SLOTS = 1 << 8
_LOW = np.uint64(0xFFFFFFFF)
_WORD = np.uint64(32)

#: After symbol s, the frequencies up to each symbol's end move towards row s: all but 8 counts per symbol belong to s.
_TOWARDS = np.array([[8 * j if j <= s else _TOTAL - 8 * (16 - j) for j in range(1, 17)] for s in range(16)], np.int16)
#: Sixteen frequencies as one item, which numpy moves at once.
_ROW = np.dtype("V32")
_TOWARDS = _TOWARDS.view(_ROW)[:, 0]
#: Every place within the total, sixteen times over, to be compared with a row.
_SAME = np.repeat(np.arange(_TOTAL, dtype=np.int16), 16).view(_ROW)
#: Of a rank plus one, by magnitude: the leading one, and how many bits are stored.  The last magnitude stores all bits.
_LEAD = np.array([*(1 << s for s in range(15)), 0], np.int64)
_BITS = np.array([*range(15), ID_BITS], np.int64)
#: Probabilities of 12 bits to log odds in steps of 1/256, and back.
_SQUASH = np.array([int(4096 / (1 + (Decimal(-x) / 256).exp())) for x in range(-2047, 2048)], np.int32).clip(1, 4095)
_STRETCH = np.searchsorted(_SQUASH, np.arange(4096)).clip(0, 4094).astype(np.int32) - 2047


class _Writer:
    def __init__(self, lanes: int, tokens: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
        self.at = np.zeros(lanes, np.int64)
        self.words = np.zeros((lanes, tokens // 4 + 16), np.uint32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Cut the lanes' ranges to the parts of these symbols, and pass on the bits that are settled."""
        step = self.range >> np.uint64(_FREQ_BITS + _FLAG_BITS)
        self.low += step * start.view(np.uint64)
        self.range = step * size.view(np.uint64)
        short = np.flatnonzero(self.range <= _LOW)
        if len(short):
            a, b = self.low[short], self.range[short]
            # A range that straddles a border of 32 bits gives up what lies beyond it.
            b = np.where((a ^ (a + b)) > _LOW, (~a + np.uint64(1)) & _LOW, b)
            self.shift(short, a)
            self.low[short], self.range[short] = a << _WORD, b << _WORD

    def shift(self, on: np.ndarray, low: np.ndarray) -> None:
        at = self.at[on]
        if int(at.max()) >= self.words.shape[1]:
            self.words = np.pad(self.words, ((0, 0), (0, self.words.shape[1])))
        self.words[on, at] = low >> _WORD
        self.at[on] = at + 1

    def finish(self) -> list[bytes]:
        every = np.arange(len(self.low))
        self.shift(every, self.low)
        self.shift(every, self.low << _WORD)
        return [w[:n].astype("<u4").tobytes() for w, n in zip(self.words, self.at)]


class _Reader(_Writer):
    def __init__(self, codes: list[bytes], rests: list[bytes]):
        super().__init__(len(codes), 4 * (max(map(len, codes)) // 4))
        for k, code in enumerate(codes):
            self.words[k, :len(code) // 4] = np.frombuffer(code, "<u4")
        self.code = (self.words[:, 0].astype(np.uint64) << _WORD) | self.words[:, 1]
        self.at += 2
        held = np.frombuffer(b"".join(rests) + bytes(4), np.uint8).astype(np.uint32)
        # The 32 bits from every byte on.
        self.windows = held[:-3] | held[1:-2] << 8 | held[2:-1] << 16 | held[3:] << 24
        sizes = np.array([len(r) for r in rests], np.int64)
        self.bit = (np.cumsum(sizes) - sizes) * 8

    def shift(self, on: np.ndarray, low: np.ndarray) -> None:
        at = self.at[on]
        self.code[on] = (self.code[on] << _WORD) | self.words[on, np.minimum(at, self.words.shape[1] - 1)]
        self.at[on] = at + 1

    def place(self) -> np.ndarray:
        """Where the coded values lie in the ranges."""
        place = (self.code - self.low) // (self.range >> np.uint64(_FREQ_BITS + _FLAG_BITS))
        return np.minimum(place.view(np.int64), _PLACES - 1)

    def rest(self, bits: np.ndarray) -> np.ndarray:
        """The lanes' next stored bits."""
        bit = self.bit
        self.bit = bit + bits
        return self.windows.take(bit >> 3, mode="clip") >> (bit & 7) & (1 << bits) - 1


def _run(coder: _Writer, out: np.ndarray, bits: np.ndarray | None) -> None:
    """Code the ranks ``out``, a column to a lane, and note how many bits of each are stored, or read the ranks
    into ``out`` if ``bits`` is None."""
    steps, lanes = out.shape
    magnitudes = np.minimum(np.frexp(np.arange(1, int(out.max(initial=0)) + 2))[1] - 1, 15)
    # The last context of each lane takes the updates of tokens that were foretold, and is never read.
    frequencies = np.empty((lanes * 17, 16), np.int16)
    frequencies[:] = np.arange(1, 17) * (_TOTAL // 16)
    frequencies = frequencies.view(_ROW)[:, 0]
    # By hashed context of one and of two tokens: the token that followed, times 16, plus how often in a row it did.
    followers = np.zeros(2 * lanes * _SLOTS, np.int32)
    odds = np.full(3 * lanes * 32, 1024, np.int16)
    weights = np.full((3, lanes), 22000, np.int32)
    slot_base = np.arange(2 * lanes).reshape(2, lanes) * _SLOTS
    odds_base = np.arange(3 * lanes).reshape(3, lanes) * 32
    row_base, end_base = np.arange(lanes) * 17, np.arange(lanes) * 16
    contexts, keys = np.zeros((3, lanes), np.int64), np.zeros((2, lanes), np.int64)
    history, before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    for t in range(steps):
        slots = (keys * 0x9E3779B1 >> 15 & _SLOTS - 1) + slot_base
        held = followers.take(slots)
        known = held >> 4
        guess = np.where(held[1] > 0, known[1], known[0])
        np.bitwise_and(held, 15, out=contexts[:2])
        contexts[:2] += (known[0] == known[1]) * 16
        contexts[2] = history
        own = contexts + odds_base
        chances = odds.take(own)
        inputs = _STRETCH.take(chances)
        mixed = weights * inputs
        chance = _SQUASH.take((mixed[0] + mixed[1] + mixed[2] >> 16) + 2047, mode="clip")
        border = chance.astype(np.int64) << _FREQ_BITS
        if bits is not None:
            token = out[t]
            hit = token == guess
        else:
            place = coder.place()
            hit = place < border
        aim = hit * np.int16(4064) + np.int16(31)
        weights += inputs * ((aim - chance) * 6) >> 12
        odds[own] = chances + (aim - chances >> 5)
        history = history * 2 + hit & 31

        row = np.where(hit, 16, before) + row_base
        frequency = frequencies.take(row).view(np.int16)
        share = 4096 - chance.astype(np.int64)
        if bits is not None:
            size = magnitudes.take(token)
            bits[t] = _BITS.take(size) * ~hit
        else:
            # A comparison's bytes are 0 or 1, so counting bits counts the symbols that end before the place.
            inside = (place - border).astype(np.int32) // (4096 - chance)
            below = frequency <= _SAME.take(inside, mode="clip").view(np.int16)
            halves = np.bitwise_count(below.view(np.uint64))
            size = (halves[::2] + halves[1::2]).astype(np.int64)
            token = out[t]
            token[:] = np.where(hit, guess, (_LEAD.take(size) | coder.rest(_BITS.take(size) * ~hit)) - 1)
        at = end_base + size
        # A row's last symbol ends at the total, which is 0 here: where the next row's first symbol starts.
        start = frequency.take(at - 1) & _TOTAL - 1
        coder.narrow(np.where(hit, 0, border + start * share), np.where(hit, border, (frequency.take(at) - start) * share))
        towards = _TOWARDS.take(size).view(np.int16)
        towards -= frequency
        towards >>= 4
        towards += frequency
        frequencies[row] = towards.view(_ROW)
        before = size * ~hit
        followers[slots] = np.where(known == token, np.minimum(held + 1, held | 15), token * 16 + 1)
        keys[1] = keys[0] * 0x2F0B + token
        keys[0] = token


def _stored_bits(ranks: np.ndarray, bits: np.ndarray) -> list[bytes]:
    """The lowest ``bits`` bits of each rank plus one, packed by lane."""
    found = []
    for a in range(0, ranks.shape[1], 128):
        lengths = bits[:, a:a + 128].T.astype(np.int64)
        ends = np.cumsum(lengths, axis=1)
        sizes = (ends[:, -1] + 7) // 8
        first = np.cumsum(sizes) - sizes
        some = lengths > 0
        length = lengths[some]
        at = (ends - lengths + first[:, None] * 8)[some]
        value = (ranks[:, a:a + 128].T[some].astype(np.int64) + 1 & (1 << length) - 1) << (at & 31)
        # No two values share a bit, so their sum is their union.
        words = int(sizes.sum()) // 4 + 2
        packed = np.bincount(at >> 5, value & 0xFFFFFFFF, words) + np.bincount((at >> 5) + 1, value >> 32, words + 1)[:words]
        data = packed.astype("<u4").tobytes()
        found += [data[s:s + n] for s, n in zip(first.tolist(), sizes.tolist())]
    return found


def encode_blocks(ids: np.ndarray) -> tuple[bytes, list[bytes]]:
    """The ids by falling frequency, and blocks of up to ``BLOCK_TOKENS`` ids, each with their number and checksum."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < (1 << ID_BITS) - 1:
        raise ValueError(f"token ids need 0 to {ID_BITS} bits")
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.int32)
    rank[order] = np.arange(len(order))
    blocks = []
    for a in range(0, len(ids), BLOCK_TOKENS * LANES):
        part = ids[a:a + BLOCK_TOKENS * LANES]
        steps = min(BLOCK_TOKENS, len(part))
        # The last block is filled up with the commonest id, which readers leave out.
        rows = np.zeros((-(-len(part) // steps), steps), np.int32)
        rows.reshape(-1)[:len(part)] = rank[part]
        ranks = np.ascontiguousarray(rows.T)
        writer, bits = _Writer(len(rows), steps), np.zeros(ranks.shape, np.uint8)
        _run(writer, ranks, bits)
        for k, (code, rest) in enumerate(zip(writer.finish(), _stored_bits(ranks, bits))):
            own = part[k * steps:(k + 1) * steps].astype("<u4")
            blocks.append(HEADER.pack(MAGIC, len(own), zlib.crc32(own.tobytes()), len(code)) + code + rest)
    return order.astype("<u4").tobytes(), blocks


def decode_blocks(order: bytes, blocks: list[bytes]) -> np.ndarray:
    """The ids of any blocks of one call, in their order; a block that does not match its checksum is an error."""
    names = np.frombuffer(order, "<u4")
    found: list[np.ndarray] = [np.zeros(0, np.uint32)]
    for a in range(0, len(blocks), LANES):
        part = blocks[a:a + LANES]
        heads = [HEADER.unpack_from(b) for b in part]
        if any(h[0] != MAGIC for h in heads):
            raise ValueError("not a token block")
        borders = [HEADER.size + h[3] for h in heads]
        ranks = np.zeros((max(h[1] for h in heads), len(part)), np.int32)
        _run(_Reader([b[HEADER.size:k] for b, k in zip(part, borders)], [b[k:] for b, k in zip(part, borders)]), ranks, None)
        for own, (_, n, checksum, _) in zip(np.ascontiguousarray(ranks.T), heads):
            ids = names.take(own[:n], mode="clip")
            if zlib.crc32(ids.tobytes()) != checksum:
                raise ValueError("a token block is damaged")
            found.append(ids)
    return np.concatenate(found)
