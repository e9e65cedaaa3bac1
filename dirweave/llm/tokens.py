"""Token counts of byte-level BPE vocabularies without making the tokens.

The merges of a word are found with a heap of adjacent pairs and a linked list of symbols: the
pair of lowest rank is merged first, then its new neighbours join the heap. A word has as many
tokens as it had bytes, less the merges, so no identifiers are looked up. The time for a word
grows with n log n, also for text without any space.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame

from dirweave.session import map_frames

# The split pattern of byte-level BPE: English contractions, words, numbers, other marks, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a vocabulary file: printable bytes stand for
    themselves, the others for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + n) for n, b in enumerate(rest)}


class TokenCounter(dict):
    """Counts the tokens of texts for one vocabulary file (JSON, byte-level BPE).

    As a dict it remembers the counts of up to ``cached_words`` words.
    """

    def __init__(self, path: str, cached_words: int = 1_000_000) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        ids: dict[str, int] = {}
        number = lambda s: ids.setdefault(s, len(ids))
        self.letters = {b: number(c) for b, c in byte_letters().items()}
        # Whole numbers keep the inner loop fast: a pair of symbols is a << 32 | b, and its merge
        # is rank << 32 | merged symbol.
        self.merges = {number(a) << 32 | number(b): rank << 32 | number(a + b)
                       for rank, (a, b) in enumerate(pairs)}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(SPLIT)
        self.cached_words = cached_words

    def word(self, word: str) -> int:
        """Tokens of one word of the split."""
        letters, merge_of = self.letters, self.merges.get
        symbols = [letters[b] for b in word.encode("utf-8", "replace")]
        n = count = len(symbols)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        # an entry is rank << 32 | position of the pair's first symbol
        heap = []
        for i in range(n - 1):
            if m := merge_of(symbols[i] << 32 | symbols[i + 1]):
                heap.append(m >> 32 << 32 | i)
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if j >= n or symbols[i] < 0:
                continue
            m = merge_of(symbols[i] << 32 | symbols[j])
            if not m or m >> 32 != entry >> 32:
                continue  # a merge has changed this pair since
            symbols[i] = merged = m & 0xFFFFFFFF
            symbols[j] = -1
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if m := merge_of(merged << 32 | symbols[k]):
                    heappush(heap, m >> 32 << 32 | i)
            h = before[i]
            if h >= 0 and (m := merge_of(symbols[h] << 32 | merged)):
                heappush(heap, m >> 32 << 32 | h)
        return count

    def text(self, text: str) -> int:
        """Tokens of a text; a special token's string counts as one."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.text, filter(None, parts)))
        return sum(map(self.__getitem__, self.split.findall(text)))

    def __missing__(self, word: str) -> int:
        n = self.word(word)
        if len(self) >= self.cached_words:
            self.clear()
        if len(word) <= 64:
            self[word] = n
        return n


@cache
def counter_for(path: str) -> TokenCounter:
    """One counter for each worker process, so that tasks share the vocabulary and the words seen."""
    return TokenCounter(path)


def token_counts(docs: DataFrame, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Count every document's tokens.

    Returns one row for each row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens). Null texts count as empty. ``vocabulary`` is a file that every
    executor has under this path; by default byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names. Each task reads it once.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = counter_for(path)
        for f in frames:
            texts = f["text"].fillna("")
            tokens = [counter.text(t) for t in texts]
            yield pd.DataFrame({"doc_id": f["doc_id"], "n_bytes": [len(t.encode("utf-8", "replace")) for t in texts],
                                "n_tokens": tokens, "over_limit": [n > limit for n in tokens]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_frames(docs.select("doc_id", "text"), count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
