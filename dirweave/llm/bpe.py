"""Encoding texts with a byte-level BPE vocabulary, and decoding them again.

Two neighbouring bytes that no vocabulary token holds side by side can never end up in one token.
Every such pair is a certain cut, so a word is split there first and its fragments are encoded by
themselves. Fragments are short and recur, also in long runs of symbols or other scripts, so most
are encoded once and then looked up.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from dirweave.llm.tokens import SPLIT, byte_letters
from dirweave.session import map_frames

ID = "I"  # an unsigned 32-bit integer


class BytePairCoder(dict):
    """Encodes and decodes texts for one vocabulary file (JSON, byte-level BPE).

    As a dict it remembers the packed token ids of up to ``remembered`` words and fragments.
    """

    def __init__(self, path: str, remembered: int = 800_000) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        vocabulary = spec["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: byte for byte, letter in letters.items()}
        self.tokens = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocabulary.items()
                       if all(c in byte_of for c in token)}
        self.joined = {pair for token in self.tokens.values() for pair in zip(token, token[1:])}
        self.byte_ids = {byte: vocabulary[letter] for byte, letter in letters.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        # Whole numbers keep the inner loop fast: a pair of ids is a << 32 | b, its merge rank << 32 | new id.
        self.merges = {vocabulary[a] << 32 | vocabulary[b]: rank << 32 | vocabulary[a + b]
                       for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: s.encode() for s, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if self.special else None
        self.split = regex.compile(SPLIT)
        self.remembered = remembered

    def fragments(self, word: bytes) -> Iterator[bytes]:
        """The parts of a word between byte pairs that no token holds."""
        start = 0
        for at, pair in enumerate(zip(word, word[1:]), 1):
            if pair not in self.joined:
                yield word[start:at]
                start = at
        yield word[start:]

    def merge(self, fragment: bytes) -> list[int]:
        """The token ids of a fragment: the adjacent pair of lowest rank is merged first, the leftmost of equals."""
        found, ids = self.merges.get, [self.byte_ids[b] for b in fragment]
        n = len(ids)
        right, left = [*range(1, n + 1)], [*range(-1, n - 1)]
        # an entry is rank << 32 | position of the pair's first symbol
        waiting = [merge >> 32 << 32 | i for i in range(n - 1) if (merge := found(ids[i] << 32 | ids[i + 1]))]
        heapify(waiting)
        while waiting:
            entry = heappop(waiting)
            i = entry & 0xFFFFFFFF
            j = right[i]
            merge = found(ids[i] << 32 | ids[j]) if j < n else None
            if not merge or merge >> 32 != entry >> 32:
                continue  # an earlier merge took one of the two
            ids[i], ids[j] = merge & 0xFFFFFFFF, -1
            right[i] = right[j]
            if right[j] < n:
                left[right[j]] = i
            for h in (left[i], i):
                if h >= 0 and right[h] < n and (merge := found(ids[h] << 32 | ids[right[h]])):
                    heappush(waiting, merge >> 32 << 32 | h)
        return [i for i in ids if i >= 0]

    def __missing__(self, piece: str | bytes) -> bytes:
        """Packed ids of a word (text), or of one of its fragments (bytes)."""
        parts = [*self.fragments(piece.encode("utf-8", "replace"))] if isinstance(piece, str) else [piece]
        packed = (b"".join(map(self.__getitem__, parts)) if len(parts) > 1
                  else array(ID, self.merge(parts[0])).tobytes())
        if len(self) >= self.remembered:
            self.clear()
        if len(piece) <= 64:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text. A special token's string becomes that token."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        return np.frombuffer(b"".join(
            array(ID, [self.special[part]]).tobytes() if n % 2
            else b"".join(map(self.__getitem__, self.split.findall(part)))
            for n, part in enumerate(parts)), ID)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included. Bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def coder_for(path: str) -> BytePairCoder:
    """One coder for each worker process, so that tasks share the vocabulary and what it remembers."""
    return BytePairCoder(path)


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every document's token ids, as (doc_id, ids).

    Null texts count as empty and have no ids. ``vocabulary`` is a file that every executor has
    under this path; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = _vocabulary(vocabulary)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = coder_for(path)
        for f in frames:
            yield pd.DataFrame({"doc_id": f["doc_id"], "ids": [coder.encode(t or "").astype(np.int32) for t in f["text"]]})

    return map_frames(docs.select("doc_id", "text"), encode,
                      f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The texts of (doc_id, ids), as (doc_id, text). Null ids give an empty text."""
    path = _vocabulary(vocabulary)

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = coder_for(path)
        for f in frames:
            yield pd.DataFrame({"doc_id": f["doc_id"],
                                "text": ["" if ids is None else coder.decode(ids) for ids in f["ids"]]})

    return map_frames(encoded.select("doc_id", "ids"), decode,
                      f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def coding_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both results.

    Returns one row for each row of ``docs``: doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (of the decoded text in UTF-8).
    Null texts count as empty. Comparing decoded_sha256 with the text's own digest shows
    whether a vocabulary keeps every text.
    """
    path = _vocabulary(vocabulary)

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = coder_for(path)
        for f in frames:
            ids = [coder.encode(t or "") for t in f["text"]]
            yield pd.DataFrame({
                "doc_id": f["doc_id"], "n_tokens": [len(i) for i in ids],
                "ids_sha256": [sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids],
                "decoded_sha256": [sha256(coder.decode(i).encode()).hexdigest() for i in ids]})

    return map_frames(docs.select("doc_id", "text"), digest,
                      f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                      "ids_sha256 string, decoded_sha256 string")
