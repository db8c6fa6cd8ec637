"""Near-duplicate documents: SimHash fingerprints linked through BK-trees.

Fingerprints within the radius are found exactly.  They are cut into blocks of
bits; two fingerprints that differ in at most ``radius`` bits agree in all but
``radius`` blocks, so each is sent to one shard for every choice of agreeing
blocks.  A shard holds a BK-tree (children keyed by their Hamming distance to
the parent) and every search follows only the edges that can lead to a match.
Fingerprints travel to the trees, not the trees to all executors, because the
trees grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.session import stash
from linkrank.sources import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_BLOCKS = 5


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    with fewer words than a shingle counts as one shingle; one without words
    has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(s, seed) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text, shingle_words: int = SHINGLE_WORDS):
    """Column expression: the SimHash of a string column as a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = [text_fingerprint((t.as_py() or "").encode(), shingle_words) for t in texts]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return simhash(text)


class BKTree:
    """Fingerprints keyed by Hamming distance to their parent."""

    def __init__(self, radius: int):
        self.radius = radius
        self.nodes: list[tuple[int, int, dict[int, int]]] = []

    def add(self, value: int, label: int) -> list[int]:
        """Insert a fingerprint; return the labels of all earlier ones within the radius."""
        nodes, radius, near = self.nodes, self.radius, []
        if nodes:
            todo = [0]
            while todo:
                other, name, children = nodes[todo.pop()]
                distance = (value ^ other).bit_count()
                if distance <= radius:
                    near.append(name)
                todo += [child for d, child in children.items()
                         if distance - radius <= d <= distance + radius]
            at = 0
            while True:
                other, _, children = nodes[at]
                distance = (value ^ other).bit_count()
                if distance not in children:
                    children[distance] = len(nodes)
                    break
                at = children[distance]
        nodes.append((value, label, {}))
        return near


def _shard_links(radius: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, tree, leader = None, None, {}

        def root(x: int) -> int:
            while leader.setdefault(x, x) != x:
                leader[x] = x = leader[leader[x]]
            return x

        for batch in batches:
            out = []
            for k, value, label in zip(batch["shard"], batch["fp"], batch["node"]):
                if k != key:
                    key, tree, leader = k, BKTree(radius), {}
                for other in tree.add(value & 0xFFFFFFFFFFFFFFFF, label):
                    a, b = root(label), root(other)
                    if a != b:
                        leader[a] = b
                        out.append((label, other))
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return links


def link_fingerprints(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """``a, b``: pairs of nodes that connect all fingerprints within ``radius`` bits.

    ``prints`` holds distinct ``fp`` with a ``node`` number each.  Every shard
    returns a spanning forest of its matches, so a group of n fingerprints
    gives n - 1 rows for a shard, never all pairs.
    """
    blocks = max(_BLOCKS, radius + 1)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept)
             for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m)))
                       for i, m in enumerate(signed)])
    dealt = prints.select("fp", "node", F.explode(shards).alias("shard"))
    return (dealt.repartition("shard").sortWithinPartitions("shard", "fp")
            .mapInPandas(_shard_links(radius), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``<id>, fp, component_id`` for every document.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``radius`` bits.  Null and blank texts have the fingerprint 0
    and are linked like any other.  Rows with a null id have no component of
    their own number: they take the smallest non-null id of their group, or
    null.  Repeated rows stay.
    """
    prints, _ = stash(docs.select(F.col(id_col).alias("_id"),
                                  fingerprint(text_col, shingle_words).alias("fp")), "simhash")
    distinct = prints.groupBy("fp").agg(F.min("_id").alias("node"))
    distinct, _ = stash(distinct, "simhash-distinct")
    links = link_fingerprints(distinct.where("node IS NOT NULL"), radius)
    groups = connected_components(links)
    named = (distinct.join(groups, "node", "left")
             .select("fp", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fp").select(F.col("_id").alias(id_col), "fp", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: near-duplicate groups of the documents table."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")
