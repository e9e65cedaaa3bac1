"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints within the radius agree on some of the blocks they are cut into, so they meet in
a bucket of those blocks. Each bucket is searched with a BK-tree: a node's children are keyed
by their distance to it, and a search follows only the edges that can lead into the radius.
Large buckets are cut into shards with a tree each, and a shard's tree is searched for the
fingerprints of the other shards, one shard of them at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirweave.operators.components import connected_components
from dirweave.session import cut_lineage, map_frames

BITS = 64
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is set if over half of them set it.

    A text with fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = _WORD.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(words[i:i + shingle_words]), seed)
                              for i in range(at, min(n, at + _CHUNK))), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > n).tolist())


class BKTree:
    """Numbers by Hamming distance; a node is [value, {distance: child}]."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while d := (value ^ node[0]).bit_count():
            if d not in node[1]:
                node[1][d] = [value, {}]
                return
            node = node[1][d]

    def within(self, value: int, radius: int) -> Iterator[int]:
        stack = [self.root] if self.root else []
        while stack:
            node = stack.pop()
            d = (value ^ node[0]).bit_count()
            if d <= radius:
                yield node[0]
            for edge, child in node[1].items():
                if d - radius <= edge <= d + radius:
                    stack.append(child)


def shard_links(members: list[int], visitors: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of a shard and its visitors that connect through members.

    Every member within the radius of a visitor ends up connected to it, by at most one link for each
    fingerprint instead of one for each pair. Without visitors, members are connected to each other.
    """
    tree, leader = BKTree(), {}

    def lead(x: int) -> int:
        while leader[x] != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    for inside, values in ((True, members), (False, visitors)):
        for value in values:
            leader.setdefault(value, value)
            if not (inside and visitors):
                for near in tree.within(value, radius):
                    leader[lead(near)] = lead(value)
            if inside:
                tree.add(value)
    return ((x, lead(x)) for x in leader if lead(x) != x)


def _bucket_keys(radius: int, blocks: int) -> list[tuple[int, int]]:
    """Bit masks, numbered: fingerprints within the radius agree under at least one mask."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    part = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [(n, sum(chosen)) for n, chosen in enumerate(combinations(part, blocks - radius))]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def shard_blocks(prints: DataFrame, radius: int, shard_rows: int) -> DataFrame:
    """Every comparison of two shards of a bucket, or of a shard with itself, as a block of rows.

    Returns mask, bucket, shard (whose members the block's tree holds), guest (whose fingerprints
    visit it), visits and fp. A block has two shards at most, however large its bucket is.
    """
    masks = F.array(*(F.struct(F.lit(n).alias("mask"), F.lit(_signed(m)).cast("long").alias("bits"))
                      for n, m in _bucket_keys(radius, radius + 2)))
    placed = (prints.select("fp", F.inline(masks))
              .select("fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("bucket")))
    sizes = (placed.groupBy("mask", "bucket").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
             .withColumn("shards", F.ceil(F.col("rows") / shard_rows).cast("int")))
    # a fingerprint visits the shards before its own, and is a member where its own and later ones visit
    return (placed.join(sizes, ["mask", "bucket"])
            .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("shards")).cast("int"))
            .select("fp", "mask", "bucket", "own", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("other"))
            .select("mask", "bucket", F.least("own", "other").alias("shard"), F.greatest("own", "other").alias("guest"),
                    (F.col("other") < F.col("own")).alias("visits"), "fp"))


def fingerprint_links(prints: DataFrame, radius: int, shard_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints as column fp.
    """
    block = ["mask", "bucket", "shard", "guest"]
    sharded = (shard_blocks(prints, radius, shard_rows)
               .repartition(*block).sortWithinPartitions(*block, "visits", "fp"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for f in frames for row in zip(
            *(f[c].tolist() for c in (*block, "visits")),
            f["fp"].to_numpy().astype(np.uint64).tolist(), strict=True))
        found: list[tuple[int, int]] = []
        for _, shard in groupby(rows, key=lambda r: r[:4]):
            sides: dict[bool, list[int]] = {False: [], True: []}
            for *_, visits, fp in shard:
                sides[visits].append(fp)
            found.extend(shard_links(sides[False], sides[True], radius))
            if len(found) >= _CHUNK:
                yield pd.DataFrame(np.array(found, np.uint64).astype(np.int64), columns=["a", "b"])
                found = []
        if found:
            yield pd.DataFrame(np.array(found, np.uint64).astype(np.int64), columns=["a", "b"])

    return map_frames(sharded, search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked at ``radius`` or fewer differing bits.

    Returns one row for each row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over such links. Null and empty texts have
    fingerprint zero and are linked like others. Copies share a fingerprint, so the search
    sees each fingerprint once, however many documents have it.
    """
    def prints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            fps = np.array([fingerprint(t, shingle_words) for t in f["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": f["doc_id"], "fp": fps.astype(np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = cut_lineage(map_frames(docs.select("doc_id", "text"), prints, f"doc_id {id_type}, fp long"),
                         "fingerprints")
    first = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("fp"), radius))
    rooted = first.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.select("fp", "root").join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return (marked.join(named, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
