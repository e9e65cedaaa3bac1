"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled. Cues, words or word beginnings that set toxic documents apart
from clean ones, label the tokens of toxic documents; the field learns from these tokens how far to
trust each cue and how tags follow each other. Forward-backward marginals then give every token's
chance of being toxic, the offending offsets, and a document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirweave.session import cut_lineage, map_frames

_TOKEN = re.compile(r"[^\W\d_]+")
PREFIXES = (8, 7, 6, 5, 4, 3)  # lengths of the word beginnings that can be cues; compounds share them
SEGMENT = 64          # tokens of a training sequence


def cue_forms(word: str) -> list[str]:
    """What can be a cue in a lower-case word, the most exact form first; beginnings end in *."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def count_forms(sample: DataFrame, toxic: int, known: list[str], wanted: list[str] | None = None) -> DataFrame:
    """In how many toxic or clean documents each form occurs, those with a known cue left out.

    The empty form counts the documents. ``wanted`` restricts the other forms.
    """
    explained, kept = frozenset(known), wanted and {*wanted, ""}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            seen: Counter = Counter()
            for text in f["text"]:
                forms = {x for w in set(_TOKEN.findall(text.lower())) for x in cue_forms(w)} | {""}
                if explained.isdisjoint(forms):
                    seen.update(forms if kept is None else forms & kept)
            yield pd.DataFrame(seen.items(), columns=["form", "docs"])

    chosen = sample.filter(F.col("toxic") == toxic).select("text")
    return map_frames(chosen, count, "form string, docs long").groupBy("form").agg(F.sum("docs").alias("docs"))


def learn_cues(sample: DataFrame, n_clean: int, false_cues: float = 0.05, most: int = 5_000, passes: int = 3) -> list[str]:
    """The forms that occur in toxic documents too often, and in clean ones too rarely, for chance.

    A form in t documents has them all toxic by chance with probability share ** t, where share is
    that of toxic documents. The least t is chosen so that all forms together give ``false_cues`` of
    them. Later passes look only at toxic documents that no cue explains yet; they are fewer, so rarer
    cues stand out. ``most`` bounds the model.
    """
    cues: list[str] = []
    for _ in range(passes):
        seen = {r["form"]: r["docs"] for r in count_forms(sample, 1, cues).filter("docs >= 3").collect()}
        n_toxic = seen.pop("", 0)
        share = n_toxic / max(1, n_toxic + n_clean)
        often = Counter(seen.values())
        least = next((t for t in range(3, n_toxic + 1)
                      if sum(n for docs, n in often.items() if docs >= t) * share ** t < false_cues), None)
        likely = [form for form, docs in seen.items() if least and docs >= least]
        if not likely:
            break
        clean = {r["form"]: r["docs"] for r in count_forms(sample, 0, [], likely).collect()}
        found = {form for form in likely if clean.get(form, 0) * 50 <= seen[form]}
        # of a word and its beginnings the shortest that is a cue says it all
        new = [c for c in found if not any(c[:n] + "*" in found for n in PREFIXES if n < len(c.rstrip("*")))]
        if not new:
            break
        cues += sorted(new, key=lambda c: (-seen[c], c))[:most - len(cues)]
    return cues


def one_of_each(sample: DataFrame, words: int = 5, passes: int = 3) -> DataFrame:
    """Keep one document of each group of copies, or every word of a copied text would look telling.

    Close copies share the smallest hash of their word runs, other texts hardly ever do. Each pass
    hashes anew and keeps one document for each smallest hash.
    """
    columns = [f"least_{i}" for i in range(passes)]

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns = np.random.default_rng(5).integers(1, 1 << 62, passes, np.uint64) * np.uint64(2) + np.uint64(1)
        for f in frames:
            least = []
            for text in f["text"]:
                tokens = text.split()
                runs = np.array([crc32(" ".join(tokens[i:i + words]).encode("utf-8", "replace"))
                                 for i in range(max(1, len(tokens) - words + 1))], np.uint64)
                least.append((runs[:, None] * turns).min(0) >> np.uint64(1))
            yield f.assign(**dict(zip(columns, np.array(least, np.int64).reshape(-1, passes).T, strict=True)))

    marked = map_frames(sample, hashes, ", ".join(["text string, toxic int", *(f"{c} long" for c in columns)]))
    for c in columns:
        marked = marked.groupBy(c).agg(F.min(F.struct("text", "toxic", *(x for x in columns if x != c))).alias("one")).select(c, "one.*")
    return marked.select("text", "toxic")


@dataclass
class ToxicTagger:
    """A two-tag chain (0 clean, 1 toxic): a weight for each cue and scores of tag changes."""

    cues: dict[str, int]     # cue -> number from 1; tokens without a cue are 0
    weights: np.ndarray      # score of tag 1 over tag 0 for each number
    changes: np.ndarray      # [from, to]
    doubt: float             # share of toxic documents among those without any cue

    def number(self, word: str) -> int:
        return next((n for form in cue_forms(word) if (n := self.cues.get(form))), 0)

    def marginals(self, at: list[int], numbers: list[int], length: int) -> np.ndarray:
        """Chance of tag 1 for the tokens with cues, at positions ``at`` of ``length`` tokens.

        The tokens between two cues all score alike, so a gap is one power of the step matrix and
        the result equals that of a pass over every token.
        """
        step = np.exp(self.changes)
        plain = step * np.exp([0.0, self.weights[0]])
        gaps = np.diff([-1, *at, length]) - 1

        def power(n: int) -> np.ndarray:
            m, base = np.eye(2), plain / plain.max()
            while n:
                m = m @ base if n & 1 else m
                base, n = base @ base, n >> 1
                base, m = base / base.max(), m / m.max()
            return m

        powers = {g: power(g) for g in set(gaps.tolist())}
        scores = np.exp(np.minimum(self.weights[numbers], 50.0))
        # both tags are as likely before the first token's score
        before, forward = np.linalg.lstsq(step.T, np.ones(2), rcond=None)[0], []
        for gap, score in zip(gaps.tolist(), scores.tolist(), strict=False):
            before = before @ powers[gap] @ step * [1.0, score]
            before /= before.sum()
            forward.append(before)
        after, out = powers[int(gaps[-1])] @ np.ones(2), np.empty(len(at))
        for i in range(len(at) - 1, -1, -1):
            both = forward[i] * after
            out[i] = both[1] / both.sum()
            after = powers[int(gaps[i])] @ step @ (np.array([1.0, scores[i]]) * after)
            after /= after.max()
        return out


def fit_chain(numbers: np.ndarray, tags: np.ndarray, counts: np.ndarray, n_cues: int,
              rounds: int = 80, rate: float = 0.3, prior: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood of the chain over sequences of equal length, each seen ``counts`` times.

    The gradient is the tags' counts less the marginals' sums from a forward-backward pass.
    """
    weights, changes = np.zeros(n_cues + 1), np.zeros((2, 2))
    total, length = counts.sum(), numbers.shape[1]
    seen = np.bincount(numbers.ravel(), (tags * counts[:, None]).ravel(), n_cues + 1)
    moves = np.zeros((2, 2))
    np.add.at(moves, (tags[:, :-1], tags[:, 1:]), np.broadcast_to(counts[:, None], tags[:, 1:].shape))
    first, second = np.zeros(n_cues + 5), np.zeros(n_cues + 5)
    for turn in range(1, rounds + 1):
        score = np.stack([np.ones(numbers.shape), np.exp(weights[numbers])], axis=2)
        step = np.exp(changes)
        forward, backward = np.empty_like(score), np.ones_like(score)
        forward[:, 0] = score[:, 0] / score[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            f = forward[:, t - 1] @ step * score[:, t]
            forward[:, t] = f / f.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            b = (score[:, t + 1] * backward[:, t + 1]) @ step.T
            backward[:, t] = b / b.sum(1, keepdims=True)
        tag = forward * backward
        tag = tag[:, :, 1] / tag.sum(2)
        pair = forward[:, :-1, :, None] * step * (score * backward)[:, 1:, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        slope = np.concatenate([
            seen - np.bincount(numbers.ravel(), (tag * counts[:, None]).ravel(), n_cues + 1),
            (moves - np.tensordot(counts, pair.sum(1), 1)).ravel()]) / total
        slope -= prior / total * np.concatenate([weights, changes.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = rate * (first / (1 - 0.9 ** turn)) / (np.sqrt(second / (1 - 0.99 ** turn)) + 1e-8)
        weights += move[:-4]
        changes += move[-4:].reshape(2, 2)
    return weights, changes


def learn_tagger(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_toxic: int = 2_500,
                 most_clean: int = 6_000, sequences: int = 4_000) -> ToxicTagger:
    """Fit the tagger on labelled documents: at most ``most_toxic`` and ``most_clean`` of them.

    ``usable`` restricts the labels by doc_id. The documents are those of the smallest hashes, so
    reruns agree. The field is fitted on up to ``sequences`` different runs of tokens.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.filter(usable)
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [known.filter(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for t, n in ((1, most_toxic), (0, most_clean))]
    # the labels are few by their limits, so they travel to the documents
    sample = (docs.select("doc_id", "text").filter(F.col("text").isNotNull())
              .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic"))
    sample = cut_lineage(one_of_each(sample), "toxic-sample")
    cues = {c: n for n, c in enumerate(learn_cues(sample, sample.filter("toxic = 0").count()), 1)}
    tagger = ToxicTagger(cues, np.zeros(len(cues) + 1), np.zeros((2, 2)), 0.0)

    def tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found: Counter = Counter()
            for text, toxic in zip(f["text"], f["toxic"], strict=True):
                numbers = [tagger.number(w) for w in _TOKEN.findall(text.lower())]
                found["plain" if not any(numbers) else "cued", toxic, ()] += 1
                for at in range(0, len(numbers), SEGMENT):
                    part = numbers[at:at + SEGMENT]
                    found["sequence", toxic if any(part) else 0, tuple(part + [0] * (SEGMENT - len(part)))] += 1
            yield pd.DataFrame([(*k[:2], list(k[2]), n) for k, n in found.items()],
                               columns=["kind", "toxic", "numbers", "n"])

    parts = (map_frames(sample, tokens, "kind string, toxic int, numbers array<int>, n long")
             .groupBy("kind", "toxic", "numbers").agg(F.sum("n").alias("n"))
             .orderBy(F.col("kind") == "sequence", F.desc("n"), F.xxhash64("numbers")).limit(sequences + 4).collect())
    plain = {r["toxic"]: r["n"] for r in parts if r["kind"] == "plain"}
    tagger.doubt = min(0.4, (plain.get(1, 0) + 0.1) / (sum(plain.values()) + 10))
    rows = [r for r in parts if r["kind"] == "sequence"]
    if rows and cues:
        numbers = np.array([r["numbers"] for r in rows])
        tags = ((numbers > 0) & (np.array([r["toxic"] for r in rows]) == 1)[:, None]).astype(int)
        tagger.weights, tagger.changes = fit_chain(numbers, tags, np.array([r["n"] for r in rows], float), len(cues))
    return tagger


def tag_documents(docs: DataFrame, tagger: ToxicTagger, span_chance: float = 0.5) -> DataFrame:
    """Score every document by its tokens' chances of being toxic.

    Returns one row for each row of ``docs``: doc_id, score (the chance that any token is toxic)
    and spans, an array of (start, end, chance) with the offending tokens' code points. Whole texts
    are read; null and empty texts get the score of documents without cues.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = model.value

        class Numbers(dict):
            def __missing__(self, word: str) -> int:
                if len(self) >= 500_000:
                    self.clear()
                self[word] = n = tagger.number(word.lower())
                return n

        number = Numbers().__getitem__
        for f in frames:
            scores, spans = [], []
            for text in f["text"]:
                numbers = list(map(number, _TOKEN.findall(text or "")))
                at = [i for i, n in enumerate(numbers) if n] if any(numbers) else []
                chances = tagger.marginals(at, [numbers[i] for i in at], len(numbers)) if at else np.empty(0)
                scores.append(1 - (1 - tagger.doubt) * float(np.prod(1 - chances)))
                hot = {i: p for i, p in zip(at, chances.tolist(), strict=True) if p >= span_chance}
                places = [m.span() for m in _TOKEN.finditer(text)] if hot else []
                spans.append([(*places[i], p) for i, p in hot.items()])
            yield pd.DataFrame({"doc_id": f["doc_id"], "score": scores, "spans": spans})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_frames(docs.select("doc_id", "text"), score, f"doc_id {id_type}, score double, spans array<struct<start:int,end:int,chance:double>>")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing: a fifth of them, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels that are not held out and score all documents.

    Returns one row for each row of ``docs``: doc_id, held_out, score, predicted (1 from a score of
    0.5) and spans. A null doc_id is not held out.
    """
    tagger = learn_tagger(docs, labels, ~held_out(F.col("doc_id")))
    return tag_documents(docs, tagger).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
