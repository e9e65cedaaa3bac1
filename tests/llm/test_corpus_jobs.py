"""Jobs that compare documents with each other, with a benchmark or with labels."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from dirweave.llm import decontaminate, exact_dedup, mixing, quality, simhash, toxicity
from dirweave.operators import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    """The stored table of odd rows and made-up texts: copies, ties, nulls and an extra column."""
    stored = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).toPandas()
    rows = [(int(r.doc_id), r.text, r.lang, r.source, 0, "x") for r in stored.itertuples()]
    rows += [(10_000 + i, t, None, None, 0, "x") for i, t in enumerate(
        [None, "", " \n", "a b", "ab", "a  b", "A b c d", "a B C D", "x " * 50_000, "x " * 50_000])]
    return rows, spark.createDataFrame(rows, DOCS)


def test_exact_duplicates(corpus):
    rows, frame = corpus
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(frame).collect()} == want
    assert exact_dedup.exact_duplicates(frame.limit(0)).count() == 0


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(corpus):
    rows, frame = corpus
    prints = {i: fingerprint(text) for i, text, *_ in rows}
    groups = []  # join groups that hold a fingerprint near to the next one
    for i, fp in prints.items():
        near = [g for g in groups if any((fp ^ other).bit_count() <= 2 for other in {prints[j] for j in g})]
        groups = [g for g in groups if g not in near] + [set().union({i}, *near)]
    want = {(i, f"{prints[i]:016x}", min(g)) for g in groups for i in g}
    assert {tuple(r) for r in simhash.near_duplicates(frame).collect()} == want


def test_links_of_shards_connect_all_near_fingerprints(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(300):
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = [simhash._signed(p) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 2, shard_rows=7)
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    for a in prints:
        for b in prints:
            if a != b and (a ^ b).bit_count() <= 2:
                assert roots[simhash._signed(a)] == roots[simhash._signed(b)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components.connected_components(chain.union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long")))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(301)} | {(900, 900), (901, 900)}


def test_edited_benchmark_passages_are_found(spark, sf01):
    rng = random.Random(2)
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(os.path.join(sf01, "benchmark.parquet")).collect()]
    filler = " ".join(t for _, t in items).split()[::7]
    rows, want = [], set()
    for n, (item, text) in enumerate(items * 3):
        words = text.split()
        for _ in range(int(len(words) * 0.15)):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = rng.choices(filler, k=rng.randrange(2))
        rows.append((n, " ".join(rng.sample(filler, 20) + words + rng.sample(filler, 20))))
        want.add((n, item))
    clean = [(5_000 + n, " ".join(rng.choices(filler, k=200))) for n in range(50)] + [(None, None), (6_000, "")]
    benchmark = spark.createDataFrame([*items, (-1, None), (-2, "")], "item_id long, text string")
    got = decontaminate.find_leaks(spark.createDataFrame(rows + clean, "doc_id long, text string"), benchmark).collect()
    found = {(r["doc_id"], r["item_id"]) for r in got}
    assert len(found & want) >= 0.97 * len(want)
    assert not {d for d, _ in found if d is None or d >= 5_000}
    exact = decontaminate.find_leaks(spark.createDataFrame(items, "doc_id long, text string"), benchmark)
    assert {(i, i) for i, _ in items} <= {(r["doc_id"], r["item_id"]) for r in exact.filter("edits = 0").collect()}


def test_leaks_equal_a_comparison_of_all_texts(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]  # made-up words, few enough that texts share runs of them
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(5, 16)))) for i in range(60)]
    items += [(100, "w1"), (101, "w2 w3"), (102, None), (103, "?!")]
    docs = [(d, " ".join(rng.choices(words, k=8) + rng.choice(items[:60])[1].split()[d % 3:] + rng.choices(words, k=8)))
            for d in range(150)] + [(900, "W1."), (901, "w1 w2 w3"), (902, "w2, w3"), (903, None), (904, ""), (None, "w1")]
    want = set()
    for d, text in docs:
        for i, item in items:
            a, b = decontaminate.words_of(item), decontaminate.words_of(text)
            near = len(a) >= 5 and decontaminate.edit_search(a, b)[0] <= len(a) // 5
            if a and (near or a == b):
                want.add((d, i))
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string"), characters_per_pass=2_000)
    found = {(r["doc_id"], r["item_id"]) for r in got.collect()}
    assert found <= want and len(found) >= 0.99 * len(want)
    assert {(900, 100), (902, 101), (None, 100)} == {(d, i) for d, i in found if i >= 100}


def test_passage_hashes_leave_few_candidates():
    rng = random.Random(5)
    # made-up words, as unevenly frequent as those of a language: one in ten is the commonest word
    words = rng.choices([f"w{i}" for i in range(5_000)], [1 / (i + 1) for i in range(5_000)], k=50_000)
    items = [(i, " ".join(rng.choices(words, k=20))) for i in range(3_000)]
    index = decontaminate.PassageIndex(items, 0.8, walks=48, places=3)
    windows = np.array([[index.numbers[w] for w in rng.choices(words, k=20)] for _ in range(300)])
    ends = np.array([windows.size])
    found = list(index.candidates(20, np.zeros(300, int), np.arange(300) * 20, windows.ravel(), ends * 0, ends))
    assert len(found) < 0.01 * 300 * 3_000


def test_edit_search_equals_the_usual_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = rng.choices(range(4), k=rng.randrange(1, 12)), rng.choices(range(4), k=rng.randrange(15))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontaminate.edit_search(a, b)[0] == min(row)


def test_mix_meets_the_targets(corpus):
    rows, frame = corpus
    got = mixing.mix_sources(frame, rows_per_range=100).toPandas()
    assert len(got) == len(rows)
    size = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert got.set_index("doc_id")["size"].to_dict() == size
    names = sorted({s for _, _, _, s, *_ in rows if s is not None}) + [None]
    sizes = pd.Series(0, index=range(len(names)))
    for i, _, _, source, *_ in rows:
        sizes[names.index(source)] += size[i]
    weights, left, target = [(3, 1, 2)[n % 3] for n in range(len(names))], 1.5 * sizes.sum(), {}
    while True:  # hand out by weight; what exceeds a source's limit goes to the others
        total = sum(w for n, w in enumerate(weights) if n not in target)
        full = [n for n, w in enumerate(weights) if n not in target and left * w / total > 2 * sizes[n]]
        if not full:
            break
        target |= {n: 2.0 * sizes[n] for n in full}
        left = 1.5 * sizes.sum() - sum(target.values())
    target |= {n: left * w / total for n, w in enumerate(weights) if n not in target}
    for n, name in enumerate(names):
        part = got[got["source"].isna() if name is None else got["source"] == name]
        assert abs(part["target"] - target[n]).max() < 1e-3
        assert abs(part["taken"].sum() - target[n]) < 2
    assert (got["taken"] <= 2 * got["size"]).all()
    again = mixing.mix_sources(frame.repartition(5), rows_per_range=100).toPandas()
    assert again.set_index("doc_id")["taken"].to_dict() == got.set_index("doc_id")["taken"].to_dict()


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    return read("documents"), read("labels")


def test_toxicity_on_held_out_labels(labelled, spark):
    docs, labels = labelled
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "stupid")], "doc_id long, text string")
    got = toxicity.score_documents(docs.select("doc_id", "text").union(odd), labels)
    rows = got.join(labels, "doc_id", "left").toPandas()
    test = rows[rows["held_out"] & rows["toxic"].notna()]
    assert (test["predicted"] == test["toxic"]).mean() > 0.98
    # one in ten toxic labels belongs to junk text without any offending word
    assert (test[test["toxic"] == 1]["predicted"]).mean() > 0.85
    assert rows["score"].between(0, 1).all() and len(rows) == docs.count() + 3


def test_marginals_equal_those_of_a_pass_over_every_token():
    tagger = toxicity.ToxicTagger({}, np.array([-2.0, 1.5, 3.0]), np.array([[0.5, -1.0], [-0.3, 0.8]]), 0.0)
    numbers = [0, 0, 1, 0, 2, 2, 0, 0, 0, 1]
    chances = np.zeros(10)
    total = 0.0
    for tags in range(1 << 10):
        path = [tags >> t & 1 for t in range(10)]
        weight = np.exp(sum(tagger.weights[n] for n, t in zip(numbers, path, strict=True) if t)
                        + sum(tagger.changes[a, b] for a, b in zip(path, path[1:], strict=False)))
        total += weight
        chances += weight * np.array(path)
    at = [i for i, n in enumerate(numbers) if n]
    got = tagger.marginals(at, [numbers[i] for i in at], 10)
    assert np.allclose(got, (chances / total)[at], atol=1e-6)


def test_quality_on_labels_left_out_of_training(labelled):
    docs, labels = labelled
    left_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    got = quality.score_quality(docs, labels.filter(~left_out)).join(labels.filter(left_out), "doc_id").toPandas()
    for label in (0, 1):
        assert (got[got["quality"] == label]["good"] == label).mean() > 0.95


def test_pipeline_judges_rows_and_not_ids(spark, tmp_path):
    # made-up documents: some have no id, others share one
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(random.Random(n).choices(words, k=60))
    leak = text(0)
    rows = [(None, leak), (None, text(1)), (7, leak), (7, text(2)), (None, text(3)), (8, text(4))]
    frame = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = sorted(t for _, t in rows if t != leak)
    got = corpus_pipeline.drop_leaks(spark, frame, str(tmp_path))
    assert got.columns == frame.columns and sorted(r["text"] for r in got.collect()) == clean
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        left = [(r["doc_id"], r["text"]) for r in stage(spark, frame, str(tmp_path)).collect()]
        assert sorted(t for _, t in left) == sorted([leak, *clean])
        assert (7, leak) in left  # a document with an id stays rather than one without
    mixed = corpus_pipeline.mix(spark, frame, str(tmp_path)).collect()
    want = mixing.mix_sources(frame).filter("taken > 0").collect()
    assert sorted((r["doc_id"] or 0, r["taken"]) for r in mixed) == sorted((r["doc_id"] or 0, r["taken"]) for r in want)


def test_one_row_of_each_group_of_copies_is_kept(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (None, "c"), (None, "c"), (3, None), (3, "")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert sorted((r["doc_id"] or 0, r["group_size"]) for r in got if r["kept"]) == [(0, 2), (1, 3), (3, 2)]


def test_no_block_of_a_large_bucket_holds_more_than_two_shards(spark):
    # fingerprints that differ in their lowest bits only share most buckets
    blocks = simhash.shard_blocks(spark.range(2000).withColumnRenamed("id", "fp"), 2, shard_rows=100)
    rows = blocks.groupBy("mask", "bucket", "shard", "guest").count().agg(F.max("count")).first()[0]
    assert rows < 2 * 150


def test_surest_documents_come_from_the_whole_corpus(spark):
    # both made-up models find longer texts better
    def longer(width, at):
        weights = np.zeros(width + 1)
        weights[at + 1] = 1
        return quality.Classifier(np.zeros(width), np.ones(width), weights)

    docs = spark.range(9000).selectExpr("id as doc_id", "id as key", "repeat('x', cast(id / 10 as int) + 1) as text",
                                        "'en' as lang", "'s' as source")
    models = [quality.Classifier(np.zeros(quality.CONTENT), np.ones(quality.CONTENT), np.zeros(quality.CONTENT + 1)),
              longer(len(quality.page_view("", None, None)), 0)]
    known = spark.createDataFrame([(8999,), (0,)], "doc_id long")
    taught = [np.array([8998, 1]), np.array([], int)]
    got = quality.surest_documents(docs, known, models, taught, 0.5, most=16)
    to_content = got[got["view"] == 0]
    assert set(to_content[to_content["label"] == 1]["key"]) == {*range(8990, 8998)}
    assert set(to_content[to_content["label"] == 0]["key"]) == {*range(2, 10)}


def test_quality_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "s"), (2, None, None, None), (None, "", "en", "s")],
                                 "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r["score"] for r in quality.score_quality(docs, labels).orderBy(F.desc("score")).collect()] == [0.5, 0, 0]
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_stages_take_columns_of_any_name_and_earlier_mixes(spark, tmp_path, labelled):
    docs, labels = labelled
    toxic = docs.join(labels.filter("toxic = 1"), "doc_id", "left_semi").limit(40)
    clean = docs.join(labels.filter("toxic = 0"), "doc_id", "left_semi").limit(400)
    stored = f"{tmp_path}/documents.parquet"
    # made-up columns named like the stages' own
    (toxic.union(clean).withColumn("gone", F.lit("x")).withColumn("mixed", F.lit(1)).withColumn("taken", F.lit(-1))
     .write.parquet(stored))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    frame = spark.read.parquet(stored)
    kept = corpus_pipeline.drop_toxic(spark, frame, str(tmp_path))
    assert kept.columns == frame.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert len(ids & {r["doc_id"] for r in toxic.collect()}) <= 10
    assert len(ids & {r["doc_id"] for r in clean.collect()}) >= 395
    mixed = corpus_pipeline.mix(spark, corpus_pipeline.mix(spark, frame, str(tmp_path)), str(tmp_path))
    assert sorted(mixed.columns) == sorted(frame.columns) and mixed.filter("taken <= 0").count() == 0
