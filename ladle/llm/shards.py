"""Size-balanced shards by sampled splitters, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladle.llm.batches import quoted
from ladle.llm.storage import stored


def _range_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """How many splitters are at or below ``key``, by binary search."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    return F.when(key < splitters[mid], _range_of(key, splitters[:mid], first)).otherwise(
        _range_of(key, splitters[mid + 1:], first + mid + 1))


def _splitters(keys: DataFrame, weight: Column, total: int, count: int, per_range: int) -> dict[int | None, list[int]]:
    """For each value of the column ``part``: quantiles that cut its keys into about equal weights.

    Each record is drawn in proportion to its weight, ``count * per_range`` draws in all; the draw depends on the
    record alone, so a repeated task draws the same.
    """
    chance = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 20)) / (1 << 20)
    drawn = keys.withColumn("draws", F.floor(weight * (count * per_range / max(total, 1)) + chance)).where("draws > 0")
    rows = drawn.groupBy("part").agg(
        F.percentile("key", [i / count for i in range(1, count)], F.col("draws")).alias("at")).collect()
    return {r.part: [int(x) for x in r.at] for r in rows}


def _with_whole_groups(dealt: DataFrame, most: float) -> DataFrame:
    """Put each group of equal checksums that a border cuts into the shard with more of it, unless it has over ``most`` bytes.

    Records lie in the order of their checksums, so only the groups at either end of a shard can be cut: two rows for each shard.
    """
    ends = dealt.groupBy("shard").agg(F.min_by("text_crc32", "place").alias("a"), F.max_by("text_crc32", "place").alias("b")).collect()
    edges = sorted({x for r in ends for x in (r.a, r.b)})
    cut = dealt.where(F.col("text_crc32").isin(edges)).groupBy("text_crc32").agg(
        F.min("shard").alias("low"), F.max("shard").alias("high"), F.sum("size").alias("bytes"),
        F.round(F.sum(F.col("size") * F.col("shard")) / F.sum("size")).cast("int").alias("whole"))
    moved = cut.where((F.col("low") < F.col("high")) & (F.col("bytes") <= most)).select("text_crc32", "whole")
    return dealt.join(F.broadcast(moved), "text_crc32", "left").withColumn("shard", F.coalesce("whole", "shard")).drop("whole")


def shard_by_size(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text: str = "text",
                  ranges: int = 128, per_range: int = 50) -> DataFrame:
    """Deal documents into ``shards`` of near equal bytes.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1; 1 for a null), ``text_crc32`` (0 for a null),
    ``shard`` and ``slot``, the gapless place in the shard from 0. Equal texts share a shard: a border that falls
    among copies moves to the nearer edge of their group. Only a group larger than a shard is split. Without such
    groups at a border, the bytes of two shards differ by no more than about one document.

    Records are ordered by a key: the text's checksum, then a hash of the id. Quantiles of a sample weighted by size
    cut the keys into ``ranges``; ranges with many more rows than the others are cut again. Each range is
    sorted in a task of its own, and the exact bytes before it tell where the shard borders fall inside it.
    """
    body = F.coalesce(quoted(text).cast("string"), F.lit(""))
    keys = stored(docs.select(quoted(id_column).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                              F.crc32(body).alias("text_crc32")), "shard-keys")
    keys = keys.withColumn("key", F.shiftleft("text_crc32", 31) + F.pmod(F.xxhash64("id"), F.lit(1 << 31)))
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    found = _splitters(keys.withColumn("part", F.lit(0)), F.col("size"), total, ranges, per_range)
    splitters = sorted(set(found.get(0, [])))
    placed = keys.withColumn("part", _range_of(F.col("key"), splitters))
    full = [r.part for r in placed.groupBy("part").count().where(F.col("count") > 3 * max(rows, 1) / ranges).collect()]
    if full:
        again = _splitters(placed.where(F.col("part").isin(full)), F.lit(1), rows, 16, ranges * per_range // 16)
        splitters = sorted({*splitters, *(s for part in again.values() for s in part)})
        placed = keys.withColumn("part", _range_of(F.col("key"), splitters))

    sizes = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    before = sizes.select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])
    inside = Window.partitionBy("part").orderBy("key", "id", "size")
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    dealt = stored(placed.join(F.broadcast(before), "part").select(
        "id", "size", "text_crc32", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place")), "shards")
    dealt = _with_whole_groups(dealt, total / shards)
    first = dealt.groupBy("shard").agg(F.min("place").alias("first"))
    return dealt.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
