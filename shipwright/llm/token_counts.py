"""Token counts of whole texts under a byte-pair vocabulary with word ends.

A text is cut at the vocabulary's special strings, each of which is one token,
then into words. Within a word, the adjacent pair of lowest rank merges first
(leftmost on ties). A heap holds the pairs and a linked list the neighbours, so a
word of n symbols takes O(n log n) however long it is. The count is the number
of initial symbols less the number of merges; no identifiers are made.

Edge cases: null and empty texts have no tokens; characters are normalised and
lower-cased one by one, as the vocabulary files of this kind ask.
"""

from __future__ import annotations

import json
import unicodedata
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

#: Distinct words remembered per Python worker. Bounds memory only: a forgotten word is counted again.
REMEMBERED = 500_000
#: Separators that str.split() takes for white space, although the vocabulary takes them for symbols.
NOT_SPACE = "\x1c\x1d\x1e\x1f"


def printable_bytes() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class TokenCounter(dict):
    """Maps each white-space-free chunk of text to its number of tokens, computed when first asked for."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        #: left id and right id in one integer -> rank of their merge, and rank -> id of the merged symbol
        self.ranks = {ids[a] << 24 | ids[b]: r for r, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.inner = [ids[c] for c in printable_bytes()]
        self.final = [ids[c + end] for c in printable_bytes()]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        if any(c in text for c in NOT_SPACE):
            return self[text]
        return sum(map(self.__getitem__, text.split()))

    def __missing__(self, chunk: str) -> int:
        plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        total = 0
        for word in self.pieces.findall(plain):
            n = self.words.get(word)
            if n is None:
                n = self.words[word] = self.count_word(word)
            total += n
        if len(chunk) < 100:
            self[chunk] = total
        return total

    def count_word(self, word: str) -> int:
        """Initial symbols less merges."""
        data = word.encode()
        n = len(data)
        symbol = [self.inner[b] for b in data]
        symbol[-1] = self.final[data[-1]]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_of, merged = self.ranks.get, self.merged
        # An entry is rank << 32 | position, so the smallest is the lowest rank, then the leftmost.
        heap = [r << 32 | i for i in range(n - 1) if (r := rank_of(symbol[i] << 24 | symbol[i + 1])) is not None]
        heapify(heap)
        merges = 0
        while heap:
            entry = heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= n or rank_of(symbol[i] << 24 | symbol[j]) != rank:
                continue  # one of the two has merged with another neighbour meanwhile
            symbol[i], symbol[j] = merged[rank], -1
            after[i] = k = after[j]
            merges += 1
            if k < n:
                before[k] = i
                if (r := rank_of(symbol[i] << 24 | symbol[k])) is not None:
                    heappush(heap, r << 32 | i)
            h = before[i]
            if h >= 0 and (r := rank_of(symbol[h] << 24 | symbol[i])) is not None:
                heappush(heap, r << 32 | h)
        return n - merges


_loaded: dict[int, TokenCounter] = {}


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of each text (long; null text: 0).

    ``tokenizer_path`` names the vocabulary's JSON file on the machine that calls
    this; its few MB go to the executors by broadcast.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        key = hash(spec.value)
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = TokenCounter(spec.value)
        return pa.array(map(_loaded[key].count, texts.to_pylist()), pa.int64())

    return count(text)
