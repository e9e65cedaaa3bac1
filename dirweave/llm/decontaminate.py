"""Find passages of benchmark items in documents, also when words were changed.

Windows as long as an item are embedded by random walks that copy a window's words one by one and
step forward or stay by a random bit for each word and step. Windows at a small edit distance then
agree in long stretches of the copy, so three sampled places near each other make a hash that they
often share and other windows hardly ever.
Independent walks repeat this until the target recall is reached, and an exact edit distance decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirweave.session import cut_lineage, map_frames

_MARKS = re.compile(r"\W+")


def plain_word(token: str) -> str:
    return _MARKS.sub("", token.lower())


def words_of(text: str | None) -> list[str]:
    """Lower-case words between white space, without punctuation."""
    return [w for w in map(plain_word, (text or "").split()) if w]


class Vocabulary(dict):
    """Numbers of the benchmark's words, by any spelling: 0 for other words, -1 for punctuation."""

    def __init__(self, known: dict[str, int], most: int = 500_000) -> None:
        self.known, self.most = known, most

    def __missing__(self, token: str) -> int:
        word = plain_word(token)
        if len(self) >= self.most:
            self.clear()
        self[token] = n = self.known.get(word, 0) if word else -1
        return n


def edit_search(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """The smallest edit distance between ``pattern`` and any run of ``text``, and that run's end.

    Bit-parallel: one step for each word of the text, whatever the pattern's length.
    """
    at: dict[int, int] = defaultdict(int)
    for i, symbol in enumerate(pattern):
        at[symbol] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, score = full, 0, len(pattern)
    best = (score, 0)
    for j, symbol in enumerate(text, 1):
        same = at.get(symbol, 0)
        down = same | minus
        across = (((same & plus) + plus) ^ plus) | same
        up = minus | ~(across | plus) & full
        less = plus & across
        score += bool(up & top) - bool(less & top)
        up, less = up << 1 & full, less << 1 & full
        plus = less | ~(down | up) & full
        minus = up & down
        best = min(best, (score, j))
    return best


def _matches(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``keys``, place in the sorted ``table``) of equal values."""
    left = np.searchsorted(table, keys)
    hits = np.flatnonzero(table[np.minimum(left, len(table) - 1)] == keys) if len(table) else np.zeros(0, int)
    left, counts = left[hits], np.searchsorted(table, keys[hits], "right") - left[hits]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(hits, counts), np.repeat(left, counts) + within


class PassageIndex:
    """Random-walk hashes of benchmark items."""

    GAP = 3  # steps between the places of one hash: enough for a walk to reach another word

    def __init__(self, items: list[tuple], similarity: float, walks: int, places: int, fewest_words: int = 5,
                 seed: int = 11) -> None:
        self.similarity, self.fewest_words = similarity, fewest_words
        vocabulary: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            if words := words_of(text):
                self.items.append((item_id, [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]))
        self.numbers, self.size = Vocabulary(vocabulary), len(vocabulary) + 1
        self.short: dict[tuple[int, ...], list[int]] = defaultdict(list)
        by_length: dict[int, list[int]] = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            if len(words) < fewest_words:
                self.short[tuple(words)].append(k)
            else:
                by_length[len(words)].append(k)
        self.longest = max(by_length, default=1)
        random = np.random.default_rng(seed)
        # step j of walk t moves on after symbol s if the top bit of s * turn[t, j] + shift[t, j] is set
        self.turn, self.shift = random.integers(0, 2**64 - 1, (2, walks, 2 * self.longest), np.uint64, endpoint=True)
        self.turn |= np.uint64(1)
        self.salt = random.integers(0, 2**64 - 1, walks, np.uint64, endpoint=True)
        self.mix = random.integers(0, 2**64 - 1, places, np.uint64, endpoint=True) | np.uint64(1)
        self.first_place = random.random(walks)
        # where windows start: runs of words that an edited copy is sure to keep, with their place in an item
        starts: dict[int, list[np.ndarray]] = defaultdict(list)
        self.hashes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n, ks in by_length.items():
            words = np.array([self.items[k][1] for k in ks], np.int64)
            run = self.sure_run(n)
            for offset in range(n - run + 1):
                codes = np.unique(self.code([words[:, offset + i] for i in range(run)]))
                starts[run].append(np.stack([codes, np.full_like(codes, n), np.full_like(codes, offset)]))
            keys, telling = self.embed(words.astype(np.uint64))
            rows, _ = np.nonzero(telling)
            order = np.argsort(keys[telling])
            self.hashes[n] = keys[telling][order], np.array(ks)[rows][order]
        self.starts = {}
        for run, parts in starts.items():
            table = np.hstack(parts)
            self.starts[run] = table[:, np.argsort(table[0])]

    def edits(self, n: int) -> int:
        return int(n * (1 - self.similarity) + 1e-9)

    def sure_run(self, n: int) -> int:
        """Words in a row, up to three, that stay whole in every copy within the edit limit."""
        return max(1, min(3, (n - self.edits(n)) // (self.edits(n) + 1)))

    def code(self, run: list[np.ndarray]) -> np.ndarray:
        return reduce(lambda a, b: a * self.size + b, run)

    def embed(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window (a row of symbols) and walk, a hash of sampled places of the walk's copy.

        Also says which hashes tell something: those whose places hold different words of the window.
        """
        count, n = windows.shape
        walks, places = len(self.salt), len(self.mix)
        first = (self.first_place * max(1, 2 * n - self.GAP * (places - 1))).astype(int)
        padded = np.hstack([windows, np.zeros((count, 1), np.uint64)]).ravel()
        row = np.arange(count)[:, None] * (n + 1)
        at, last = np.zeros((count, walks), int), np.full((count, walks), -1)
        keys, telling = np.tile(self.salt, (count, 1)), np.ones((count, walks), bool)
        for j in range(min(2 * n, first.max() + self.GAP * (places - 1) + 1)):
            symbol = padded[row + at]
            for place in range(places):
                if len(some := np.flatnonzero(first + self.GAP * place == j)):
                    here = at[:, some]
                    keys[:, some] += symbol[:, some] * self.mix[place]
                    telling[:, some] &= (here > last[:, some]) & (here < n)
                    last[:, some] = here
            at += (symbol * self.turn[:, j] + self.shift[:, j]).view(np.int64) < 0
            np.minimum(at, n, out=at)
        return keys, telling

    def find(self, texts: list[str | None], most_words: int = 1_000_000) -> Iterator[tuple[int, object, int, int]]:
        """Matches as (text number, item_id, edits, last word), the best one for each text and item.

        Texts are searched together until they hold ``most_words`` words.
        """
        number, docs, size = self.numbers.__getitem__, [], 0
        for d, text in enumerate(texts):
            ids = np.fromiter(map(number, (text or "").split()), np.int64)
            docs.append(ids[ids >= 0])
            size += len(docs[-1])
            if size >= most_words or d == len(texts) - 1:
                for doc, *match in self.search(docs):
                    yield d + 1 - len(docs) + doc, *match
                docs, size = [], 0

    def search(self, docs: list[np.ndarray]) -> Iterator[tuple[int, object, int, int]]:
        for d, ids in enumerate(docs):
            for k in self.short.get(tuple(ids.tolist()), ()) if len(ids) < self.fewest_words else ():
                yield d, self.items[k][0], 0, len(ids)
        words, ends = np.concatenate(docs), np.cumsum([len(ids) for ids in docs])
        begins = ends - [len(ids) for ids in docs]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for n, d, start in self.windows(words, ends):
            slack = self.edits(n)
            for doc, at, k in self.candidates(n, d, start, words, begins, ends):
                first = max(begins[doc], at - slack)
                item, around = self.items[k][1], words[first:min(ends[doc], at + n + slack)].tolist()
                if sum(map(set(around).__contains__, item)) < n - slack:
                    continue  # too many of the item's words are missing
                edits, end = edit_search(item, around)
                if edits <= slack:
                    best[doc, k] = min(best.get((doc, k), (n, 0)), (edits, int(first - begins[doc]) + end))
        for (doc, k), (edits, end) in best.items():
            yield doc, self.items[k][0], edits, end

    def windows(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length of items, the documents and starts of windows around a run that such an item has."""
        found = []
        for run, (codes, lengths, offsets) in self.starts.items():
            parts = [words[i:max(0, len(words) - run + 1) + i] for i in range(run)]
            at = np.flatnonzero(np.logical_and.reduce([p > 0 for p in parts]))
            doc = np.searchsorted(ends, at, "right")
            inside = at + run <= ends[doc]
            at, doc = at[inside], doc[inside]
            hits, rows = _matches(codes, self.code([p[at] for p in parts]))
            found.append(np.stack([lengths[rows], doc[hits], at[hits] - offsets[rows]]))
        if not found:
            return
        lengths, doc, start = np.hstack(found)
        for n in np.unique(lengths).tolist():
            # a window may start before its document, by less than the longest item
            span = len(words) + self.longest
            doc_n, start_n = np.divmod(np.unique(doc[lengths == n] * span + start[lengths == n] + self.longest), span)
            yield n, doc_n, start_n - self.longest

    def candidates(self, n: int, doc: np.ndarray, start: np.ndarray, words: np.ndarray, begins: np.ndarray,
                   ends: np.ndarray, batch: int = 4096) -> Iterator[tuple[int, int, int]]:
        """Windows and items that share a hash of some walk, as (document, start, item)."""
        table, items = self.hashes[n]
        for b in range(0, len(doc), batch):
            d, s = doc[b:b + batch], start[b:b + batch]
            at = s[:, None] + np.arange(n)
            inside = (at >= begins[d][:, None]) & (at < ends[d][:, None])
            keys, _ = self.embed(np.where(inside, words[np.clip(at, 0, len(words) - 1)], 0).astype(np.uint64))
            hits, rows = _matches(table, keys.ravel())
            pairs = np.unique(hits // keys.shape[1] * len(self.items) + items[rows])
            for row, k in zip(*(p.tolist() for p in np.divmod(pairs, len(self.items))), strict=True):
                yield int(d[row]), int(s[row]), k


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, walks: int = 48,
               places: int = 3, fewest_words: int = 5, characters_per_pass: int = 10_000_000) -> DataFrame:
    """Find the documents that hold a benchmark item's text, whole or with some words changed.

    Returns one row for each document and item that match: doc_id, item_id, edits (words to insert,
    delete or replace), similarity (1 - edits / words of the item) and last_word (where the passage
    ends, in words). Texts are compared as lower-case words. Items of fewer than ``fewest_words``
    words turn up in any text, so they match only documents that consist of just these words. Items
    without words match nothing, nor do null or empty texts. Repeated rows give repeated results.

    All documents are read once for about every ``characters_per_pass`` characters of the benchmark,
    which bounds what each task holds in memory. With ``walks`` and ``places`` as given, 99 in 100
    passages with a fifth of their words changed are found, and all that are unchanged.
    """
    items = benchmark.select("item_id", "text")
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // characters_per_pass
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))

    def leaks(part: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        index = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows.collect()])

        def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            passages = PassageIndex(index.value, similarity, walks, places, fewest_words)
            lengths = {item: len(words) for item, words in passages.items}
            for f in frames:
                found = [(f["doc_id"].iat[d], item, edits, 1 - edits / lengths[item], end)
                         for d, item, edits, end in passages.find(f["text"].tolist())]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "edits", "similarity", "last_word"])

        return map_frames(docs.select("doc_id", "text"), search, f"doc_id {id_type}, item_id {item_type}, edits int, similarity double, last_word int")

    return reduce(DataFrame.union, map(leaks, range(passes)))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    leaky = cut_lineage(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaky-documents")
    return docs.join(leaky, docs["doc_id"].eqNullSafe(leaky["doc_id"]), "left_anti")
