"""Near-duplicate groups by BagMinHash signatures over the multiset of word runs.

Each distinct run of five words, with the times it occurs as its weight, owns Poisson processes over the
discretised weights: one for the interval (0, 1], then one for each doubling, (1, 2], (2, 4] and so on. A point has a time, a height
among the weights and a signature place; it counts if its height is within the weight. The earliest point of each
place is the signature, and two documents agree in a place with a chance equal to their weighted Jaccard
similarity. Points come in order of time, so a process stops as soon as it can't improve any place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle.llm.batches import quoted, with_text_result
from ladle.llm.components import connected_components
from ladle.llm.storage import stored
from ladle.llm.words import Words, mixed

BANDS, ROWS = 22, 5  # documents of similarity 0.8 meet in a band with a chance of 0.9998
BLOCK = 400  # members of a bucket that one task compares with as many others
SENT_IDS = 1_000_000


def weighted_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text: hash, text and times."""
    hashes, owner = Words(texts).shingles(size)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[:len(hashes)])
    return hashes[first], owner[first], np.diff(np.append(first, len(hashes)))


def bag_signatures(hashes: np.ndarray, owner: np.ndarray, times: np.ndarray, texts: int, places: int) -> np.ndarray:
    """One row of ``places`` earliest points for each text; infinite for a text without runs."""
    best = np.full(texts * places, np.inf)
    layer = np.zeros(len(hashes), np.int64)
    seeds, owners, weights, layers = [hashes], [owner], [times], [layer]
    more = np.flatnonzero(times > 1)
    level = 1
    while len(more):
        seeds.append(mixed(hashes[more] + np.uint64(level)))
        owners.append(owner[more])
        weights.append(times[more])
        layers.append(np.full(len(more), level))
        more = more[times[more] > 2 ** level]
        level += 1
    seed, own, weight, layer = map(np.concatenate, (seeds, owners, weights, layers))
    width = np.where(layer == 0, 1.0, 2.0 ** (layer - 1))
    floor = np.where(layer == 0, 0.0, width)
    clock = np.zeros(len(seed))
    while len(seed):
        seed = mixed(seed + np.uint64(0x632BE59BD9B4E019))
        clock = clock - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / width
        draw = mixed(seed ^ np.uint64(0xA0761D6478BD642F))
        place = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        within = (layer == 0) | (floor + width * ((draw >> np.uint64(32)).astype(np.float64) / 2.0 ** 32) < weight)
        np.minimum.at(best, (own * places + place)[within], clock[within])
        open_ = np.unique(own)
        latest = np.zeros(texts)
        latest[open_] = best.reshape(texts, places)[open_].max(axis=1)
        on = clock < latest[own]
        seed, own, weight, layer, width, floor, clock = (x[on] for x in (seed, own, weight, layer, width, floor, clock))
    return best.reshape(texts, places)


def with_bands(docs: DataFrame, size: int, keep: list[str]) -> DataFrame:
    """Append ``signature`` (4 bytes for each place), null for texts without words."""

    def compute(texts: pa.Array) -> pa.Array:
        best = bag_signatures(*weighted_shingles(texts, size), len(texts), BANDS * ROWS)
        marks = mixed(best.view(np.uint64)).astype(np.uint32)
        return pa.array([m.tobytes() if ok else None for m, ok in zip(marks, np.isfinite(best[:, 0]))], pa.binary())

    return with_text_result(docs, "signature", T.BinaryType(), compute, keep=keep)


def with_runs(docs: DataFrame, size: int, keep: list[str]) -> DataFrame:
    """Append ``runs``: word runs as numbers, the second and later times of a run as numbers of their own."""

    def compute(texts: pa.Array) -> pa.Array:
        hashes, owner, times = weighted_shingles(texts, size)
        first = np.cumsum(times) - times
        nth = np.arange(times.sum()) - np.repeat(first, times)
        runs = mixed(np.repeat(hashes, times) + nth.astype(np.uint64)).astype(np.uint32).view(np.int32)
        counts = np.bincount(np.repeat(owner, times), minlength=len(texts))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(runs))

    return with_text_result(docs, "runs", T.ArrayType(T.IntegerType()), compute, keep=keep)


def _runs_of(asked: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The word runs of the asked documents.

    Up to ``SENT_IDS`` ids (a few MB) go to the scan itself, so only the texts asked for leave it; more ids meet
    the texts in a shuffled join.
    """
    asked = stored(asked.select("id").distinct(), "asked")
    few = asked.count() <= SENT_IDS
    return stored(with_runs(texts.join(F.broadcast(asked) if few else asked, "id", "left_semi"), size, ["id"]), "runs")


def _star_links(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose multisets of word runs really overlap so much."""
    runs = _runs_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts, size)
    both = pairs.join(runs.select(F.col("id").alias("a"), F.col("runs").alias("x")), "a").join(
        runs.select(F.col("id").alias("b"), F.col("runs").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared >= similarity * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _rest_links(members: DataFrame, similarity: float) -> DataFrame:
    """Links between members of one bucket that belong to different groups so far.

    A bucket is cut into blocks, and each two blocks are compared in a task of their own, so no group has to
    fit into one place. Signatures that agree clearly less than asked rule a pair out, the word runs decide on the
    others, and only links that join two groups come out.
    """
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    cut = members.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    spread = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "id", "component",
        "signature", "runs", (F.col("own") <= F.col("other")).alias("left"), (F.col("own") >= F.col("other")).alias("right"))
    id_type = members.schema["id"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])

    def compare(table: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(table.num_rows, -1)
        group = np.unique(np.array(table["component"].to_pylist()), return_inverse=True)[1]
        left, right = (np.flatnonzero(table[c].to_numpy()) for c in ("left", "right"))
        runs = [np.sort(np.array(r.values)) for r in table["runs"]]
        lengths = np.array([len(r) for r in runs])
        a, b = [], []
        for i in left:
            near = right[group[right] != group[i]]
            near = near[(marks[near] == marks[i]).mean(axis=1) >= similarity - 0.2]
            if not len(near):
                continue
            flat = np.concatenate([runs[j] for j in near])
            there = runs[i][np.minimum(np.searchsorted(runs[i], flat), lengths[i] - 1)] == flat
            shared = np.add.reduceat(there.astype(np.int64), np.cumsum(lengths[near]) - lengths[near])
            for j in near[shared >= similarity * (lengths[near] + lengths[i] - shared)]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    a.append(i)
                    b.append(j)
        return pa.table({c: table["id"].take(pa.array(x, pa.int64())) for c, x in (("a", a), ("b", b))})

    return spread.groupBy("cell").applyInArrow(compare, schema).distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = 5,
                          similarity: float = 0.8) -> DataFrame:
    """The group of each document, as its id and ``group_id``, the smallest id of the group.

    Documents are linked if the multisets of their runs of ``size`` words have a weighted Jaccard similarity of at
    least ``similarity``; groups are the connected components. Equal texts always share a group, null
    and empty ones too. A text with fewer words is one run; a text without words is alone but for its copies.

    Copies fold into one representative first. Representatives that share a band link to the first of the
    bucket, which joins large groups in linear work. Buckets that still hold several groups are then
    compared fully, in blocks. Every likely link is checked on the word runs themselves.
    """
    source = docs.select(quoted(id_column).alias("id"), F.coalesce(quoted(text).cast("string"), F.lit("")).alias("text"))
    signed = stored(with_bands(source.withColumn("content", F.unhex(F.md5("text"))), size, ["id", "content"]), "signatures")
    unique = signed.groupBy("content").agg(F.min("id").alias("id"), F.min("signature").alias("signature"))
    bands = [F.xxhash64(F.lit(b), F.substring("signature", 1 + 4 * ROWS * b, 4 * ROWS)) for b in range(BANDS)]
    banded = unique.where("signature is not null").select("id", F.explode(F.array(*bands)).alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("members")).where("members > 1")
    met = stored(banded.join(leaders, "bucket"), "buckets")

    stars = met.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_star_links(stored(stars, "near-pairs"), source, size, similarity), "near-links")
    groups = connected_components(links)

    grouped = met.where("members > 2").join(groups, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    several = grouped.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    rest = stored(grouped.join(several.select("bucket"), "bucket", "left_semi"), "mixed-buckets")
    members = _runs_of(rest, source, size).join(unique.select("id", "signature"), "id")
    more = stored(_rest_links(rest.join(members, "id"), similarity), "near-links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    copies = signed.join(unique.select("content", F.col("id").alias("first")), "content").select("id", "first")
    return copies.join(groups.select(F.col("id").alias("first"), "component"), "first", "left").select(
        F.col("id").alias(id_column), F.coalesce("component", "first").alias("group_id"))
