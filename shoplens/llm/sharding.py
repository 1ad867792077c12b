"""Placing rows in shards with a tree of weighted hash draws.

The cluster is a tree: regions hold racks, racks hold shards.  A key descends
from the root; at every level each child draws ``-ln(u) / weight`` from a hash of
the key and the child's own path, and the smallest draw wins.  A key's choice at
a node depends only on the children of that node, so when one weight changes,
keys move only between the subtrees whose weights changed.  A shard added in a
region of its own therefore takes rows from the others, and none of those move
among themselves.

Rows with a null key all land in the same shard.  Everything is a column
expression; no table is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; ``shard`` is set on leaves only."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def balanced_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of ``regions * racks * shards`` equal shards numbered from 0."""
    number = iter(range(regions * racks * shards))
    return Node(
        "root",
        tuple(
            Node(
                f"region{r}",
                tuple(
                    Node(f"rack{k}", tuple(Node(f"shard{n}", shard=n) for n in (next(number) for _ in range(shards))))
                    for k in range(racks)
                ),
            )
            for r in range(regions)
        ),
    )


def with_extra_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """``tree`` with one more shard, in a region of its own, so only that shard gains rows."""
    rack = Node("rack0", (Node(f"shard{shard}", shard=shard, own_weight=weight),))
    return Node(tree.name, (*tree.children, Node(f"region-of-shard{shard}", (rack,))))


def _draw(key: Column, path: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``; the hash's upper 53 bits give a uniform number in (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(path)), 11)
    return -F.log((bits + F.lit(0.5)) * F.lit(2.0**-53)) / F.lit(float(weight))


def _descend(node: Node, path: str, key: Column) -> Column:
    if node.shard is not None:
        return F.lit(node.shard)
    if len(node.children) == 1:
        child = node.children[0]
        return _descend(child, f"{path}/{child.name}", key)
    draws = [_draw(key, f"{path}/{c.name}", c.weight) for c in node.children]
    least = F.least(*draws)
    chosen = None
    for child, draw in zip(node.children, draws):
        below = _descend(child, f"{path}/{child.name}", key)
        chosen = F.when(draw == least, below) if chosen is None else chosen.when(draw == least, below)
    return chosen


def shard_of(key: Column, tree: Node) -> Column:
    """The shard (int) that ``key`` lands in."""
    return _descend(tree, tree.name, key).cast("int")


def number_slots(df: DataFrame, shard: str, key: str, name: str = "slot", buckets: int = 1024) -> DataFrame:
    """Adds a gapless position from 0 within each shard.

    A shard can hold a large part of all rows, so rows are numbered within
    ``buckets`` hash buckets of each shard and a bucket starts where the rows of
    the buckets before it end.  The counts are ``shards * buckets`` small rows.
    """
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(buckets)).cast("int")
    dealt = df.withColumn("_bucket", bucket)
    before = Window.partitionBy("_shard").orderBy("_of_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(shard).alias("_shard"), F.col("_bucket").alias("_of_bucket"))
        .count()
        .select("_shard", "_of_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(key))
    numbered = dealt.withColumn("_place", within).join(
        F.broadcast(starts), (F.col(shard) == F.col("_shard")) & (F.col("_bucket") == F.col("_of_bucket"))
    )
    return numbered.select(*df.columns, (F.col("_start") + F.col("_place") - 1).cast("long").alias(name))


def assign_shards(docs: DataFrame, tree: Node, grown: Node, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, size, text checksum, shard, slot and its shard in the ``grown`` tree.

    The size is the text's UTF-8 bytes plus 1; a null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
        shard_of(F.col(key), grown).alias("grown_shard"),
    )
    return number_slots(placed, "shard", key)
