"""Byte-pair encoding and decoding by walking a trie of words.

The encoding of a word is found from the last token of each of its prefixes: the
prefix of length d ends in the one token t for which the tokens before t, the
encoding of the prefix without t, stay apart from t when merges run in rank order. So a
prefix's state is one token, and words that share a prefix share its states.

The distinct words of a batch go into a trie, which is walked depth first. The
trie is kept as the sorted list of its words: in that order each node's subtree
is adjacent, and the stack of states along the current path is all that the walk
needs, however many words there are.

Edge cases: null and empty texts have no tokens and decode to the empty text.
Special strings inside texts become their own token. Any text comes back exactly.
"""

from __future__ import annotations

import json
from array import array
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shipwright.llm.token_counts import REMEMBERED, printable_bytes

#: How byte-level vocabularies of this kind cut a text into words; a word carries the space before it.
WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters of text whose words go into one trie.
SPLIT_CHARS = 4_000_000


class TrieEncoder:
    """Encodes and decodes texts with one byte-level vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, byte = spec["model"]["vocab"], {c: b for b, c in enumerate(printable_bytes())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.text_of: list[bytes] = [b""] * size
        for token, i in vocab.items():
            if token not in self.special:
                self.text_of[i] = bytes(byte[c] for c in token)
        for token, i in self.special.items():
            self.text_of[i] = token.encode()
        #: rank of each merge by its parts; each token's parts and the rank that makes it (-1: a single byte)
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: list[tuple[int, int]] = [(-1, -1)] * size
        self.made = [-1] * size
        for r, m in enumerate(spec["model"]["merges"]):
            a, b = m.split(" ") if isinstance(m, str) else m
            pair, i = (vocab[a], vocab[b]), vocab[a + b]
            self.rank[pair] = r
            if self.made[i] < 0:
                self.parts[i], self.made[i] = pair, r
        specials = set(self.special.values())
        # A token that merging its own bytes doesn't give can't end any prefix.
        self.ids: dict[bytes, int] = {}
        for i in sorted((i for i in vocab.values() if i not in specials), key=self.made.__getitem__):
            a, b = self.parts[i]
            if self.made[i] < 0 or (self.ids.get(self.text_of[a]) == a and self.ids.get(self.text_of[b]) == b
                                    and self.stay_apart(a, b, self.made[i])):
                self.ids[self.text_of[i]] = i
        self.longest = max(map(len, self.ids))
        self.apart: dict[int, bool] = {}  # by left and right token in one integer
        self.encoded: dict[str, bytes] = {}
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def stay_apart(self, left: int, right: int, before: float = inf) -> bool:
        """Whether no merge of a rank under ``before`` joins what meets where two neighbouring tokens touch.

        Goes back in time: at each step, the one of the two that was made last is
        split again. A merge across the border counts if both sides were still whole
        when its turn came. Of equal merges, the leftmost goes first.
        """
        left_until = right_until = before
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < left_until and (rank < right_until or rank == right_until < before):
                return False
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                right_until, right = self.made[right], self.parts[right][0]
            else:
                return True

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids (32-bit integers) of distinct words, by a depth-first walk over their trie."""
        out, find, apart, longest = {}, self.ids.get, self.apart, self.longest
        if len(apart) > REMEMBERED:
            apart.clear()
        last, start, path = [-1], [0], b""  # of each prefix on the path: its last token, and where that starts
        for word in sorted(w.encode() for w in words):
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], start[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # One start only gives a token that fits. Most often the last token grows, or a new one begins.
                for at in chain((start[-1], end - 1), range(max(0, end - longest), end - 1)):
                    token = find(word[at:end])
                    if token is None:
                        continue
                    if at:
                        pair = last[at] << 24 | token
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self.stay_apart(last[at], token)
                        if not fits:
                            continue
                    last.append(token)
                    start.append(at)
                    break
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end = start[end]
            out[word.decode()] = array("i", tokens[::-1]).tobytes()
            path = word
        return out

    def words(self, text: str | None) -> list[str]:
        if self.cuts is None or not text or not self.cuts.search(text):
            return WORDS.findall(text or "")
        return [w for i, part in enumerate(self.cuts.split(text)) for w in ([part] if i % 2 else WORDS.findall(part))]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text. Some texts are split at a time, so that few words are held at once."""
        out, at, known = [], 0, self.encoded
        while at < len(texts):
            split, size = [], 0
            while at < len(texts) and size < SPLIT_CHARS:
                split.append(self.words(texts[at]))
                size += len(texts[at] or "")
                at += 1
            if len(known) > REMEMBERED:
                known.clear()
            if not known:
                known.update({w: array("i", [i]).tobytes() for w, i in self.special.items()})
            known.update(self.encode_words([w for w in set().union(*split) if w not in known]))
            out += [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


_loaded: dict[int, TrieEncoder] = {}


def _encoder(spec) -> TrieEncoder:
    key = hash(spec.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TrieEncoder(spec.value)
    return _loaded[key]


def _vocabulary(spark: SparkSession, path: str):
    """The few MB of a vocabulary file, sent to the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _ids_array(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def encoded(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """The token ids of each text (array<int>; null text: an empty array)."""
    spec = _vocabulary(spark, tokenizer_path)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _ids_array(_encoder(spec).encode(texts.to_pylist()))

    return encode(text)


def round_trip(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """The token ids of each text and what they decode to: a struct of ids and text.

    Nesting the two columns instead would encode every text twice.
    """
    spec = _vocabulary(spark, tokenizer_path)

    @arrow_udf("ids array<int>, text string")
    def there_and_back(texts: pa.Array) -> pa.Array:
        encoder = _encoder(spec)
        ids = encoder.encode(texts.to_pylist())
        return pa.StructArray.from_arrays([_ids_array(ids), pa.array(map(encoder.decode, ids), pa.string())], ["ids", "text"])

    return there_and_back(text)


def decoded(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """The text of each array of token ids (null: the empty text)."""
    spec = _vocabulary(spark, tokenizer_path)

    @arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        encoder, arrays = _encoder(spec), arrays.fill_null([]) if arrays.null_count else arrays
        flat = arrays.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *arrays.value_lengths().to_pylist()])
        return pa.array([encoder.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return decode(ids)
