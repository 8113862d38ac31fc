"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

The encoding of a word ends in exactly one token, and so does the encoding of
each of its prefixes.  That last token is all the state a prefix needs.  New
words are inserted into a trie, in effect: they are taken in sorted order, and
each keeps the states of the prefix it shares with the one before, so a shared
prefix is encoded once.  Following the last tokens back gives a word's ids.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voxframe.llm.words import byte_slices

# How the two public tokenizers split text into words before pairs are merged.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LOWER_CASE = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_END = b"\xff"  # never part of UTF-8 text; stands for the end-of-word mark
_UNEVEN = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}] |\x00"  # spaces after white space, and the mark that splits pieces
_LATIN = re.compile("[\0-ÿ]*")
_MOST_CACHED = 200_000


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


_OF_CHARACTER = _byte_characters()


def _raw(token: str, suffix: str) -> bytes:
    ends = bool(suffix) and token.endswith(suffix)
    body = token[: -len(suffix)] if ends else token
    return bytes(_OF_CHARACTER.get(c, 63) for c in body) + (_END if ends else b"")


def token_bytes(model: dict) -> pa.Array:
    """What each id of a tokenizer file's vocabulary stands for."""
    vocabulary, suffix = model["model"]["vocab"], model["model"].get("end_of_word_suffix") or ""
    found = {i: _raw(token, suffix).replace(_END, b" ") for token, i in vocabulary.items()}
    found |= {x["id"]: x["content"].encode() for x in model["added_tokens"]}
    return pa.array([found.get(i, b"") for i in range(1 + max(found))], pa.binary())


def decode_ids(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids; bytes that are not UTF-8 become replacement characters."""
    filled = pc.fill_null(ids, pa.scalar([], ids.type))
    found = _joined(tokens, filled.flatten(), pc.subtract(filled.offsets, filled.offsets[0]))
    try:
        return found.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in found.to_pylist()], pa.string())


class Encoder:
    """Encodes as the tokenizer file does, without adding special tokens."""

    _most_cached = _MOST_CACHED

    def __init__(self, source: str):
        model = json.loads(source)
        vocabulary, suffix = model["model"]["vocab"], model["model"].get("end_of_word_suffix") or ""
        self._library = Tokenizer.from_str(source)
        self._spaced = not suffix  # white space belongs to the words after it, rather than being dropped
        self._words = regex.compile(BYTE_LEVEL if self._spaced else LOWER_CASE)
        self._is_word = re.compile((" " if self._spaced else "") + "[A-Za-zªµºÀ-ÖØ-öø-ÿ]+").fullmatch
        added = {x["content"]: x["id"] for x in model["added_tokens"]}
        self._added = added
        self._at_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")

        # Tokens numbered by when merging makes them: bytes first, then bytes that end a word, then the merges.
        self._number: dict[bytes, int] = {}
        self._parts: list[tuple[int, int]] = []
        self._merged: dict[tuple[int, int], int] = {}
        self._out: list[int] = []
        for character, byte in _OF_CHARACTER.items():
            self._new(bytes([byte]), vocabulary[character], (-1, -1))
        if suffix:
            for character, byte in _OF_CHARACTER.items():
                if byte != 255:
                    parts = (self._number[bytes([byte])], self._number[_END])
                    self._new(bytes([byte]) + _END, vocabulary[character + suffix], parts)
        for merge in model["model"]["merges"]:
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            left, right = _raw(a, suffix), _raw(b, suffix)
            self._new(left + right, vocabulary[a + b], (self._number[left], self._number[right]))

        self.size = 1 + max([*vocabulary.values(), *added.values()])
        self._single = [self._number.get(bytes([b])) for b in range(256)]
        self._lengths = [len(t) for t in self._number]
        self._written = [i.to_bytes(4, "little") for i in self._out]
        self._agrees: dict[int, bool] = {}
        self._cache: dict[str, bytes] = {}

    def _new(self, token: bytes, out: int, parts: tuple[int, int]) -> None:
        self._merged[parts] = self._number[token] = len(self._out)
        self._parts.append(parts)
        self._out.append(out)

    def _side_by_side(self, a: int, b: int) -> bool:
        """Whether merging ever leaves token ``a`` followed by token ``b``.

        Goes back in time from the finished tokens, undoing the later merge
        first.  The pair fails if the two pieces that meet at the boundary at
        some time would have merged before either was used up.
        """
        ends_a = ends_b = len(self._out)
        while True:
            merged = self._merged.get((a, b))
            if merged is not None and merged < ends_a and merged <= ends_b:
                return False
            if a > b:
                ends_a, a = a, self._parts[a][1]
            else:
                ends_b, b = b, self._parts[b][0]
            if a < 0 or b < 0:
                return True

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of every word as little-endian 32-bit integers, sharing the work on common prefixes."""
        number, agrees, lengths, written, out = self._number, self._agrees, self._lengths, self._written, {}
        single = self._single
        last, before = [-1], b""
        for word in sorted(words):
            same = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                same += 1
            del last[same + 1 :]
            if same == 0:
                last.append(number[word[:1]])
                same = 1
            for end in range(same + 1, len(word) + 1):
                token = single[word[end - 1]]
                if agrees.get(last[-1] << 32 | token):  # most often, the last byte stays alone at first
                    last.append(token)
                    continue
                for start in range(end - 1, 0, -1):
                    token = number.get(word[start:end])
                    if token is not None:
                        pair = last[start] << 32 | token
                        fits = agrees.get(pair)
                        if fits is None:
                            fits = agrees[pair] = self._side_by_side(last[start], token)
                        if fits:
                            last.append(token)
                            break
                else:  # the whole prefix is one token
                    last.append(number[word[:end]])
            ids, end = b"", len(word)
            while end:
                ids = written[last[end]] + ids
                end -= lengths[last[end]]
            out[word] = ids
            before = word
        return out

    def _split(self, piece: str) -> list[bytes | int]:
        """A piece of text as words to merge within, and ids of special tokens."""
        out: list[bytes | int] = []
        for part in self._at_added.split(piece) if "<" in piece else (piece,):
            if part in self._added:
                out.append(self._added[part])
            elif _LATIN.fullmatch(part):
                words = self._words.findall(part if self._spaced else part.lower())
                out += [w.encode() if self._spaced else w.encode() + _END for w in words]
            else:  # rarer characters follow the library's own Unicode tables
                if self._library.normalizer is not None:
                    part = self._library.normalizer.normalize_str(part)
                for word, _ in self._library.pre_tokenizer.pre_tokenize_str(part):
                    out.append(bytes(map(_OF_CHARACTER.__getitem__, word)) + (b"" if self._spaced else _END))
        return out

    def _uneven_pieces(self, text: str) -> list[str]:
        parts = self._at_added.split(text)
        return [w for p in parts for w in ([p] if p in self._added else self._words.findall(p))]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none.

        Texts are cut into pieces that can be encoded one by one.  Each
        different piece is encoded once, and its ids are copied to all places
        where it stands.
        """
        texts = pc.fill_null(texts, "")
        if not self._spaced:
            return self._encode_pieces(pc.split_pattern(texts, " "))
        # A space always starts a new word, unless white space comes before it.
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        even = texts.filter(pc.invert(uneven))
        found = self._encode_pieces(pc.split_pattern(pc.replace_substring(even, " ", "\0 "), "\0"))
        if len(even) == len(texts):
            return found
        rest = pa.array([self._uneven_pieces(t) for t in texts.filter(uneven).to_pylist()], pa.list_(pa.string()))
        order = np.argsort(np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        return pa.concat_arrays([found, self._encode_pieces(rest)]).take(pa.array(order))

    def _encode_pieces(self, pieces: pa.ListArray) -> pa.Array:
        cache = self._cache
        if len(cache) > self._most_cached:
            cache.clear()
        if len(self._agrees) > _MOST_CACHED:
            self._agrees.clear()
        places = pieces.values.dictionary_encode()
        different = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in different if p not in cache]
        if new:
            plain = {p: p.encode() if self._spaced else p.lower().encode() + _END for p in filter(self._is_word, new)}
            mixed = {p: self._split(p) for p in new if p not in plain}
            ids = self.encode_words({*plain.values(), *(w for ws in mixed.values() for w in ws if isinstance(w, bytes))})
            cache.update((p, ids[w]) for p, w in plain.items())
            for p, ws in mixed.items():
                cache[p] = b"".join([ids[w] if isinstance(w, bytes) else w.to_bytes(4, "little") for w in ws])
        return _joined(pa.array([cache[p] for p in different], pa.binary()), places.indices, pieces.offsets)


def _joined(values: pa.Array, chosen: pa.Array, offsets: pa.Array) -> pa.Array:
    """For each range of ``chosen`` that ``offsets`` bound, its chosen byte strings joined."""
    taken = values.take(chosen)
    _, ends, data = taken.buffers()
    bounds = np.frombuffer(ends, np.int32)[: len(taken) + 1] if len(taken) else np.zeros(1, np.int32)
    bounds = bounds[offsets.to_numpy()]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), data or pa.py_buffer(b"")])


@lru_cache(maxsize=2)
def encoder(source: str) -> Encoder:
    """The encoder of a tokenizer file's content, made once in each Python process."""
    return Encoder(source)


def share_tokenizer(df: DataFrame, tokenizer: str) -> Broadcast:
    """The content of a tokenizer file (a few megabytes) for every task."""
    with open(tokenizer, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: str, text_column: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text; a null text has none.

    ``tokenizer`` is the path of a tokenizer file that the driver can read.
    """
    source = share_tokenizer(docs, tokenizer)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own, lists = encoder(source.value), []
        for part in byte_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 21):
            _, ends, data = (found := own.encode(part.column(0))).buffers()
            offsets = np.frombuffer(ends, np.int32)[: len(found) + 1] // 4
            lists.append(pa.ListArray.from_arrays(offsets, np.frombuffer(data, np.int32)[: offsets[-1]]))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    # Marked so, it runs once for all that use its result.
    return docs.withColumn(into, ids.asNondeterministic()(F.col(text_column)))


def decode(docs: DataFrame, tokenizer: str, ids_column: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of the ids; null ids give an empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        tokens = docs.sparkSession.sparkContext.broadcast(token_bytes(json.load(file)))

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        return decode_ids(tokens.value, ids)

    return docs.withColumn(into, texts(F.col(ids_column)))
