"""Byte-pair encoding of all words of many texts at once, on arrays.

All words take part in each round: every word merges its earliest pair, and
words without a pair left drop out.  It gives the same ids as the encoder that
shares prefixes.  It is faster where most words are new, and holds no memory
between calls.  Texts of ASCII and the common accented letters are also split
into words on arrays; others go through the general encoder's splitting.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from voxframe.llm.bpe import Encoder
from voxframe.llm.words import text_buffer

_NONE = np.int32(np.iinfo(np.int32).max)
_BITS = 20
_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_KIND = np.full(256, _OTHER, dtype=np.uint8)  # control characters, most of Unicode, and what may begin a contraction or special token
_KIND[33:127] = _SIGN
_KIND[[39, 60]] = _OTHER
_KIND[[9, 10, 13, 32]] = _SPACE
_KIND[48:58] = _DIGIT
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_FACTORS = [np.uint64(x | 1) for x in np.random.default_rng(11).integers(1 << 62, 1 << 63, 64, dtype=np.uint64)]


def _slots(keys: np.ndarray, factor: np.uint64) -> np.ndarray:
    return ((keys * factor) >> np.uint64(64 - _BITS)).astype(np.int64)


class BatchEncoder(Encoder):
    """Encodes as :class:`Encoder` does, all new words of a batch together."""

    _most_cached = 0

    def __init__(self, source: str):
        super().__init__(source)
        pairs = [(a, b, token) for (a, b), token in self._merged.items() if a >= 0]
        a, b, token = np.array(pairs, dtype=np.int64).T
        # Tokens are numbered in the order of merging, so a pair's token is also its turn.
        self._keys = np.full(len(self._out), (1 << 64) - 1, dtype=np.uint64)
        self._keys[token] = self._key(a, b)
        self._tables, rest = [], np.sort(token)
        while len(rest):  # pairs that share a place in one table go to the next
            keys = self._keys[rest]
            factor = min(_FACTORS, key=lambda f: len(keys) - len(np.unique(_slots(keys, f)))) if len(rest) < 5000 else _FACTORS[0]
            places, first = np.unique(_slots(keys, factor), return_index=True)
            table = np.zeros(1 << _BITS, dtype=np.int32)
            table[places] = rest[first]
            self._tables.append((factor, table))
            rest = np.delete(rest, first)
        self._byte = np.array([self._number[bytes([i])] if bytes([i]) in self._number else 0 for i in range(256)], dtype=np.int32)
        self._last = np.array([self._number.get(bytes([i, 255]), 0) for i in range(256)], dtype=np.int32)
        self._ids = np.array(self._out, dtype="<u4")
        self._number = self._merged = self._parts = self._written = None  # the arrays hold all that is needed

    @staticmethod
    def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)

    def _merge_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or none."""
        keys, out = self._key(a, b), np.full(len(a), _NONE)
        for factor, table in self._tables:
            found = table[_slots(keys, factor)]
            out = np.where(self._keys[found] == keys, found, out)
        return out

    def _merged_words(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each word has, from their bytes' tokens."""
        word, done = np.repeat(np.arange(len(lengths)), lengths), [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32))]
        while len(tokens):
            turn = np.full(len(tokens), _NONE)
            new = np.concatenate(([True], word[1:] != word[:-1]))
            inside = np.flatnonzero(~new) - 1
            turn[inside] = self._merge_of(tokens[inside], tokens[inside + 1])
            starts = np.flatnonzero(new)
            first = np.repeat(np.minimum.reduceat(turn, starts), np.diff(starts, append=len(tokens)))
            over = first == _NONE
            done.append((word[over], tokens[over]))
            merges = np.flatnonzero((turn == first) & ~over)
            # Of overlapping pairs, such as in "aaa", every second one merges, from the left.
            at = np.arange(len(merges))
            apart = np.concatenate(([True], np.diff(merges) > 1))[: len(merges)]
            merges = merges[(at - np.maximum.accumulate(np.where(apart, at, 0))) % 2 == 0]
            tokens[merges] = turn[merges]
            keep = ~over
            keep[merges + 1] = False
            tokens, word = tokens[keep], word[keep]
        word, tokens = (np.concatenate(x) for x in zip(*done))
        return self._ids[tokens[np.argsort(word, kind="stable")]], np.bincount(word, minlength=len(lengths))

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of every word as little-endian 32-bit integers."""
        listed = list(words)
        lengths = np.fromiter(map(len, listed), np.int64, len(listed))
        data = np.frombuffer(b"".join(listed), dtype=np.uint8)
        tokens = self._byte[data]
        if not self._spaced:  # each word's last byte is the mark of its end
            ends = np.cumsum(lengths) - 1
            tokens[ends - 1] = self._last[data[ends - 1]]
            tokens, lengths = np.delete(tokens, ends), lengths - 1
        ids, counts = self._merged_words(tokens, lengths)
        ids, bounds = ids.tobytes(), (4 * np.concatenate(([0], np.cumsum(counts)))).tolist()
        return {w: ids[a:b] for w, a, b in zip(listed, bounds, bounds[1:])}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        if self._spaced:
            return super().encode(texts)
        data, offsets = text_buffer(texts)
        kind = _KIND[data]
        accented = np.flatnonzero(data[:-1] == 0xC3)  # U+00C0 to U+00FF
        accented = accented[(data[accented + 1] & 0x3F) % 32 != 0x17]  # but for the signs of multiplication and division
        kind[accented] = kind[accented + 1] = _LETTER
        odd = np.diff(np.concatenate(([0], np.cumsum(kind == _OTHER)))[offsets]) > 0
        if odd.any():
            parts = [super().encode(texts.filter(pa.array(odd))), self.encode(texts.filter(pa.array(~odd)))]
            order = np.argsort(np.argsort(~odd, kind="stable"), kind="stable")
            return pa.concat_arrays(parts).take(pa.array(order))
        lower = np.where((data >= 65) & (data <= 90), data + 32, data)
        second = accented + 1
        lower[second] = np.where(data[second] < 0xA0, data[second] + 32, data[second])
        lower[second[data[second] == 0x9F]] = 0x9F  # ß is a small letter
        starts = np.concatenate(([True], (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)))[: len(kind)]
        starts[offsets[:-1][offsets[:-1] < len(kind)]] = True
        inside = kind != _SPACE
        ends = np.append(starts[1:], True)[inside]
        # Each different word is merged once, and its ids are copied to all places where it stands.
        bounds = np.concatenate(([0], np.flatnonzero(ends) + 1)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(lower[inside])]).dictionary_encode()
        which, (letters, bounds) = words.indices.to_numpy(), text_buffer(words.dictionary)
        tokens, last = self._byte[letters], bounds[1:] - 1
        tokens[last] = self._last[letters[last]]
        ids, counts = self._merged_words(tokens, np.diff(bounds))
        begins, counts = (np.cumsum(counts) - counts)[which], counts[which]
        shift = np.repeat(begins - (np.cumsum(counts) - counts), counts)
        ids = ids[np.arange(len(shift)) + shift]
        first_word = np.searchsorted(np.flatnonzero(starts & inside), offsets)
        bounds = (4 * np.concatenate(([0], np.cumsum(counts)))[first_word]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])


@lru_cache(maxsize=1)
def batch_encoder(source: str) -> BatchEncoder:
    """The encoder of a tokenizer file's content, made once in each Python process."""
    return BatchEncoder(source)
