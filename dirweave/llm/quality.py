"""Document quality by co-training: two classifiers with different views teach each other.

One sees the text's characters, the other what can be told about a page without reading it. Each
round, the unlabelled documents that one view is surest about join the other view's training data.
Both are then calibrated on labelled documents they never trained on, and their log odds are added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirweave.session import cut_lineage, map_frames

CONTENT = 512  # hashed pairs of neighbouring bytes
_CHUNK = 1 << 20


def content_view(text: str) -> np.ndarray:
    """Shares of the text's byte pairs, hashed; the square root keeps frequent ones from ruling."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(CONTENT)
    for at in range(0, len(data), _CHUNK):
        part = data[at:at + _CHUNK + 1].astype(np.uint32)
        counts += np.bincount((part[:-1] * 31 + part[1:] * 7) % CONTENT, minlength=CONTENT)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def page_view(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """A page's measures: size, lines, repeated lines and words, word length, language and source.

    Which language or source it is doesn't count, only whether it is known: a source's good name
    must not carry a bad page.
    """
    lines, words = text.split("\n"), text.split()
    n = max(1, len(words))
    return np.array([np.log1p(len(text)), np.log1p(len(lines)), len(set(lines)) / len(lines), len(set(words)) / n,
                     len(text) / n / 10, len(max(words, key=len, default="")) / 50, n / len(lines) / 100,
                     lang is None, source is None], np.float32)


@dataclass
class Classifier:
    """Logistic regression on standardised features; ``scale`` and ``shift`` calibrate its log odds."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        return self.scale * (z @ self.weights[1:] + self.weights[0]) + self.shift


def _slopes(z: np.ndarray, y: np.ndarray, prior: float, rounds: int = 300) -> np.ndarray:
    """Logistic regression by gradient steps with momentum; classes weigh the same."""
    z = np.hstack([np.ones((len(z), 1), np.float32), z])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    w, speed = np.zeros(z.shape[1]), np.zeros(z.shape[1])
    rate = 4.0 / (share @ (z ** 2).sum(1) + 4 * prior)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        speed = 0.9 * speed + rate * (z.T @ (share * (y - chance)) - prior * w)
        w += speed
    return w


def fit(x: np.ndarray, y: np.ndarray) -> Classifier:
    mean, spread = x.mean(0), x.std(0) + 1e-3
    return Classifier(mean, spread, _slopes(np.clip((x - mean) / spread, -8, 8), y, 1e-3))


def calibrate(view: Classifier, x: np.ndarray, y: np.ndarray) -> None:
    """Platt scaling: fit slope and shift of the log odds to labels that were not trained on."""
    if 0 < y.sum() < len(y):
        odds = view.log_odds(x)
        size = odds.std() + 1e-6
        shift, scale = _slopes((odds[:, None] / size).astype(np.float32), y, 1e-2)
        view.scale, view.shift = float(max(scale, 0.0) / size), float(shift)


def co_train(views: list[np.ndarray], labels: np.ndarray, surest: Callable, rounds: int = 4) -> list[Classifier]:
    """Train one classifier for each view on rows labelled 0 or 1.

    A quarter of them only calibrate. In each round ``surest(models, good)``, where good is the share
    of good labels, gives every view more rows and labels: those that the other view is surest about.
    """
    tests = np.arange(len(labels)) % 4 == 0
    good = float(labels[~tests].mean()) if len(labels) > 1 else 0.5
    taught = [(x[~tests], labels[~tests]) for x in views]
    for _ in range(rounds):
        more = surest([fit(*t) for t in taught], good)
        taught = [(np.vstack([x, new_x]), np.concatenate([y, new_y]))
                  for (x, y), (new_x, new_y) in zip(taught, more, strict=True)]
    models = [fit(*t) for t in taught]
    for x, model in zip(views, models, strict=True):
        calibrate(model, x[tests], labels[tests])
    return models


def _views(f: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    texts = f["text"].fillna("")
    return (np.array([content_view(t) for t in texts]).reshape(-1, CONTENT),
            np.array([page_view(*r) for r in zip(texts, f["lang"], f["source"], strict=True)]).reshape(len(f), -1))


def _features(rows: DataFrame, once: bool = False) -> pd.DataFrame:
    """Both views of rows of (key, quality, text, lang, source), in order of their keys; ``once`` drops copies."""
    def views(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for f in frames:
            if once:
                f = f[~f["key"].duplicated() & ~f["key"].isin(seen)]
                seen.update(f["key"].tolist())
            content, page = _views(f)
            yield pd.DataFrame({"key": f["key"], "quality": f["quality"],
                                "content": [x.tobytes() for x in content], "page": [x.tobytes() for x in page]})

    found = map_frames(rows.select("key", "quality", "text", "lang", "source"), views,
                       "key long, quality int, content binary, page binary").toPandas()
    return (found.drop_duplicates("key") if once else found).sort_values(["key", "quality"])


def _arrays(rows: pd.DataFrame, view: str) -> np.ndarray:
    width = CONTENT if view == "content" else len(page_view("", None, None))
    return np.array([np.frombuffer(b, np.float32) for b in rows[view]], np.float32).reshape(-1, width)


def surest_documents(docs: DataFrame, known: DataFrame, models: list[Classifier], taught: list[np.ndarray],
                     good: float, most: int, share: float = 0.1) -> pd.DataFrame:
    """What each view is surest about among all documents without a label.

    ``docs`` holds doc_id, key (of the content, so copies count once), text, lang and source; ``known``
    the labelled doc_ids; ``taught`` the keys that each view has already learned from the other one.
    Returns view (the one to teach), key and label: for each view at most ``most`` rows and ``share`` of
    the documents, good and bad ones in the proportion of the labels.
    """
    state = docs.sparkSession.sparkContext.broadcast((models, taught))

    def odds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models, taught = state.value
        for f in frames:
            content, page = (m.log_odds(x) for m, x in zip(models, _views(f), strict=True))
            yield pd.DataFrame({"doc_id": f["doc_id"], "key": f["key"], "odds_0": page, "odds_1": content,
                                "new_0": ~f["key"].isin(taught[0]), "new_1": ~f["key"].isin(taught[1])})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = map_frames(docs, odds, f"doc_id {id_type}, key long, odds_0 double, odds_1 double, new_0 boolean, new_1 boolean")
    free = cut_lineage(scored.join(known.select("doc_id"), "doc_id", "left_anti").drop("doc_id")
                       .groupBy("key").agg(*(F.max(c).alias(c) for c in ("odds_0", "odds_1", "new_0", "new_1"))),
                       "quality-odds")
    n = min(int(share * free.count()), most)
    picks = [free.filter(f"new_{view}").orderBy(order(f"odds_{view}"), "key").limit(count)
             .select(F.lit(view).alias("view"), "key", F.lit(label).alias("label"))
             for view in (0, 1) for label, order, count in ((0, F.asc, int(n * (1 - good))), (1, F.desc, int(n * good)))]
    return reduce(DataFrame.union, picks).toPandas()


def learn_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 6_000, most_taught: int = 6_000,
                  rounds: int = 4) -> list[Classifier]:
    """Co-train on labelled documents and on what the views find surest among all others.

    The training data have to fit into memory: at most ``most_labelled`` labelled documents, those of
    the smallest hashes, and ``most_taught`` others for each view. Without labelled documents there are no models.
    """
    known = cut_lineage(labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
                        .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")), "quality-labels")
    docs = docs.select("doc_id", F.xxhash64("text", "lang", "source").alias("key"), "text", "lang", "source")
    picked = cut_lineage(docs.select("doc_id").distinct().join(known, "doc_id")
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled), "quality-sample")
    rows = _features(docs.join(F.broadcast(picked), "doc_id")).sample(frac=1, random_state=3)
    if rows.empty:
        return []
    names = ("content", "page")
    taught = [np.empty(0, np.int64) for _ in names]

    def surest(models: list[Classifier], good: float) -> list[tuple[np.ndarray, np.ndarray]]:
        picks = surest_documents(docs, known, models, taught, good, most_taught // rounds)
        keys = docs.sparkSession.createDataFrame([(k,) for k in set(picks["key"].tolist())], "key long")
        found = _features(docs.join(F.broadcast(keys), "key", "left_semi").withColumn("quality", F.lit(-1)), once=True)
        more = []
        for view, name in enumerate(names):
            named = found.merge(picks[picks["view"] == view], on="key")
            taught[view] = np.concatenate([taught[view], named["key"].to_numpy(np.int64)])
            more.append((_arrays(named, name), named["label"].to_numpy(int)))
        return more

    return co_train([_arrays(rows, name) for name in names], rows["quality"].to_numpy(int), surest, rounds)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents and score all of them.

    Returns one row for each row of ``docs``: doc_id, content_score and page_score (each view's
    calibrated chance of good quality), score (both combined) and good (score of 0.5 or more). Null
    texts count as empty, and empty texts score zero. Without any labelled document all others score 0.5.
    """
    models = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            odds = ([m.log_odds(x) for m, x in zip(models.value, _views(f), strict=True)]
                    if models.value else [np.zeros(len(f))] * 2)
            some = f["text"].fillna("").str.strip().ne("").to_numpy()
            chances = [some / (1 + np.exp(-np.clip(o, -30, 30))) for o in (*odds, sum(odds))]
            yield pd.DataFrame({"doc_id": f["doc_id"], "content_score": chances[0], "page_score": chances[1],
                                "score": chances[2], "good": chances[2] >= 0.5})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_frames(docs.select("doc_id", "text", "lang", "source"), score,
                      f"doc_id {id_type}, content_score double, page_score double, score double, good boolean")
