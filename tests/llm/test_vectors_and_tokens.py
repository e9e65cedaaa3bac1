"""Token ids, whitening and hard negatives against the tokenizer library and plain numpy."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dirweave.llm import bpe, hard_negatives, whitening
from dirweave.llm.spectrum import count_above, leading_eigenpairs

VECTORS = "vec_id long, embedding array<float>, label int, x string"


def test_token_ids_equal_the_library_and_decode_back(spark, sf01):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    # made-up texts: special tokens, unusual spaces, long runs and other scripts
    texts = ["", None, "<|endoftext|> a<|endoftext|>b", "\x00\x85 　 x\n\n  y  ", "a" * 30_000, "~!@x" * 5_000, "don't 123abc",
             "😀👩‍👩‍👧 नमस्ते 漢字かな交じり文", "��", "<|endoftext|>"]
    texts += [r["text"] for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("text").limit(300).collect()]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "")],
                                 "doc_id long, text string, ids string")
    digests = {r["doc_id"]: r for r in bpe.coding_digests(docs, path).collect()}
    encoded = bpe.encode_documents(docs, path)
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    decoded = {r["doc_id"]: r["text"] for r in bpe.decode_documents(encoded, path).collect()}
    assert len(digests) == len(ids) == len(decoded) == len(texts) + 1
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == want
        assert decoded[i] == library.decode(want, skip_special_tokens=False) == (text or "")
        assert digests[i]["n_tokens"] == len(want)
        assert digests[i]["ids_sha256"] == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.coding_digests(docs.limit(0), path).count() == 0


def test_no_token_crosses_a_forced_cut():
    coder = bpe.coder_for(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    word = "Straße漢字~}{x\x07y".encode()
    fragments = [*coder.fragments(word)]
    assert len(fragments) > 1 and b"".join(fragments) == word
    assert [i for f in fragments for i in coder.merge(f)] == coder.merge(word)


def matrices():
    rng = np.random.default_rng(3)
    turned = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    yield np.cov(rng.standard_normal((200, 24)).T)
    yield np.cov(rng.standard_normal((5, 24)).T)  # rank 4
    yield np.diag([3.0, 3, 3, 2, 2, 0])
    yield turned @ np.diag(np.r_[5, 5 + 1e-9, 5 + 1e-13, np.linspace(1, 2, 27)]) @ turned.T
    yield np.zeros((4, 4))
    yield np.array([[2.5]])


def test_leading_eigenpairs():
    for matrix in matrices():
        want = np.linalg.eigvalsh(matrix)[::-1]
        values, vectors = leading_eigenpairs(matrix, 16)
        assert len(values) == min(16, (want > 1e-9).sum())
        assert np.allclose(values, want[:len(values)], rtol=0, atol=1e-12 * max(want[0], 1))
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11)
        for shift in (0.5, 1.7, 2.9):
            assert count_above(matrix, shift) == (want > shift).sum()


def made_up_vectors(n, d, labels=4, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, d)) / np.sqrt(d)
    x[n // 2:n // 2 + n // 10] = x[0]  # a group of copies
    rows = [(i, [float(v) for v in np.float32(e)], int(rng.integers(labels)), "clash") for i, e in enumerate(x)]
    odd = [(n, None, 1, ""), (n + 1, [1.0, None] + [0.0] * (d - 2), 1, ""), (n + 2, [float("nan")] * d, 1, ""),
           (n + 3, [float("inf")] * d, 1, ""), (n + 4, [], 1, ""), (n + 5, [1.0], 1, "")]
    return rows, odd


def test_whitening(spark):
    rows, odd = made_up_vectors(300, 20)
    rows = [*rows, rows[7]]
    got = whitening.whiten(spark.createDataFrame(rows + odd, VECTORS)).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov((fit - fit.mean(axis=0)).T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert len(got) == 16 * len(rows) and set(got["n"]) == {n}
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    for k in range(1, 17):
        part = got[got["component"] == k].sort_values("vec_id")
        order = np.argsort([r[0] for r in rows], kind="stable")
        want = (x - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        sign = np.sign(want @ want) * np.sign(part["whitened"].to_numpy() @ want[order])
        assert np.allclose(part["whitened"], sign * want[order], atol=1e-8)
        assert (part["deviation"].to_numpy() == deviation[order]).all()
        assert np.allclose(part["explained"], values[-k] / values.sum())
    assert got["identity_error"].max() < 1e-9
    # without variance there is nothing to scale
    assert whitening.whiten(spark.createDataFrame([rows[0]] * 3, VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame(odd[:3], VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0


def brute_force_negatives(rows, every):
    rows = sorted(rows)
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    for i in np.flatnonzero(ids % every == 0):
        scores = x @ x[i]
        order = np.argsort(-scores, kind="stable")
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            for rank, j in enumerate(fits[:5], 1):
                yield ids[i], ids[p], rank, ids[j], scores[p], scores[j]


@pytest.mark.parametrize("n,d,labels", [(400, 16, 4), (60, 3, 12), (12, 8, 1)])
def test_hard_negatives(spark, n, d, labels):
    rows, odd = made_up_vectors(n, d, labels)
    odd += [(n + 6, rows[0][1], None, ""), (None, rows[0][1], 1, ""), rows[3]]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force_negatives(rows, 10))


def test_blocks_and_lowered_thresholds_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "EXPECTED", 1)  # so most windows need lower thresholds
    whole = hard_negatives.fill_windows
    monkeypatch.setattr(hard_negatives, "fill_windows", lambda *args: whole(*args, rows_per_block=70, anchors_per_block=9))
    rows, _ = made_up_vectors(300, 16)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force_negatives(rows, 10))


def test_no_vectors_give_no_negatives(spark):
    _, odd = made_up_vectors(10, 4)
    for rows in ([], odd[:3]):
        assert hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0).count() == 0
