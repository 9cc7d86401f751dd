"""A static range asymmetric numeral system (rANS) for token ids, in numpy.

Each block of ids is coded by many lanes side by side: lane k takes ids k, k + LANES, and so on. One numpy
operation advances all lanes, and the 32-bit words they give off are interleaved in the order in which the
decoder will ask for them. Blocks share a frequency table but no state, so any block can be decoded alone.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE = 20  # frequencies add up to 2 ** SCALE
LANES = 1024
BLOCK_IDS = 1 << 18
_LOW = np.uint64(1 << 31)  # states stay from here up to 2 ** 63
_WORD = np.uint64(32)
_S = np.uint64(SCALE)


class CorruptBlock(ValueError):
    """A block whose checksum differs from the one stored with it."""


@dataclass(frozen=True)
class FrequencyTable:
    """The ids that occur, in ascending order, with their shares of 2 ** SCALE."""

    ids: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        """The table of some ids; every id that occurs gets a share of at least one."""
        found, counts = np.unique(ids, return_counts=True)
        if len(found) > 1 << SCALE:
            raise ValueError("more distinct ids than shares")
        shares = 1 + counts * ((1 << SCALE) - len(found)) // max(1, len(ids))
        if len(found):
            shares[np.argmax(counts)] += (1 << SCALE) - shares.sum()
        return cls(found.astype("<u4"), shares.astype("<u4"))

    def packed(self) -> bytes:
        return zlib.compress(self.ids.tobytes() + self.shares.tobytes())

    @classmethod
    def unpacked(cls, data: bytes) -> FrequencyTable:
        ids, shares = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(ids, shares)


@dataclass(frozen=True)
class Block:
    """A coded block: how many ids, the lanes' states to start from, the words, and the ids' crc32."""

    n_ids: int
    states: bytes
    words: bytes
    checksum: int


class Coder:
    """Encodes and decodes blocks of ids under one frequency table."""

    def __init__(self, table: FrequencyTable) -> None:
        self.table = table
        self.share = table.shares.astype(np.uint64)
        self.start = np.cumsum(self.share) - self.share

    def encode(self, ids: np.ndarray) -> Block:
        symbols = np.searchsorted(self.table.ids, ids)
        states = np.full(LANES, _LOW)
        words = []
        for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES) if len(ids) else ():
            symbol = symbols[at : at + LANES]
            share, x = self.share[symbol], states[: len(symbol)]
            full = x >= share << np.uint64(63 - SCALE)
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> _WORD, x)
            turns, rest = np.divmod(x, share)
            states[: len(symbol)] = (turns << _S) + rest + self.start[symbol]
        stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
        return Block(len(ids), states.astype("<u8").tobytes(), stream.tobytes(), zlib.crc32(ids.astype("<u4").tobytes()))

    def decode(self, block: Block) -> np.ndarray:
        """The ids of a block; raises :class:`CorruptBlock` if they don't have the stored checksum."""
        if not hasattr(self, "_symbol_at"):
            self._symbol_at = np.repeat(np.arange(len(self.share), dtype=np.int32), self.table.shares)
        states = np.frombuffer(block.states, "<u8").astype(np.uint64)
        words = np.frombuffer(block.words, "<u4")
        symbols = np.empty(block.n_ids, np.int32)
        used = 0
        for at in range(0, block.n_ids, LANES):
            x = states[: min(LANES, block.n_ids - at)]
            slot = x & np.uint64((1 << SCALE) - 1)
            symbol = self._symbol_at[slot]
            symbols[at : at + len(x)] = symbol
            x = self.share[symbol] * (x >> _S) + slot - self.start[symbol]
            low = np.flatnonzero(x < _LOW)
            taken = words[used : used + len(low)]
            if len(taken) < len(low):
                raise CorruptBlock("a block ends early")
            x[low] = x[low] << _WORD | taken
            used += len(low)
            states[: len(x)] = x
        ids = self.table.ids[symbols]
        if zlib.crc32(ids.tobytes()) != block.checksum:
            raise CorruptBlock("a block's ids differ from its checksum")
        return ids
