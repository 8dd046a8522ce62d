"""Sharding by a weighted hash tree: region, then rack, then shard.

At each level every child of the current node draws a number from a hash of the row's key
and the child's name; the draw is exponential with the child's weight, and the smallest
wins. A child therefore receives its share of the node's weight, and a changed weight
moves rows only into or out of the subtree that changed.

A shard added by ``with_extra_shards`` opens a region of its own. No other weight changes,
so rows move into the new shard and nowhere else.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# region -> rack -> shard -> weight
Tree = dict[int, dict[int, dict[int, float]]]

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2


def even_tree(shards: int, shards_per_rack: int = SHARDS_PER_RACK,
              racks_per_region: int = RACKS_PER_REGION) -> Tree:
    """Shards 0..shards-1 of weight 1, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(rack // racks_per_region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def with_extra_shards(tree: Tree, weights: list[float]) -> Tree:
    """The tree with one more region for each weight, holding a single new shard."""
    grown = {region: racks for region, racks in tree.items()}
    region = max(grown, default=-1) + 1
    rack = max((r for racks in tree.values() for r in racks), default=-1) + 1
    shard = max((s for racks in tree.values() for rs in racks.values() for s in rs),
                default=-1) + 1
    for i, weight in enumerate(weights):
        grown[region + i] = {rack + i: {shard + i: weight}}
    return grown


def _weight(node: float | dict) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _winner(key: list[Column], level: str, children: dict) -> Column:
    """The child with the smallest exponential draw; ties go to the smaller number."""
    alive = {child: _weight(node) for child, node in children.items() if _weight(node) > 0}
    if len(alive) == 1:
        return F.lit(next(iter(alive))).cast("int")
    draws = []
    for child, weight in sorted(alive.items()):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{level}{child}"), *key), 11)
        uniform = (bits + F.lit(0.5)) * F.lit(math.ldexp(1.0, -53))
        draws.append(F.struct((-F.ln(uniform) / F.lit(weight)).alias("draw"),
                              F.lit(child).cast("int").alias("child")))
    return F.least(*draws).getField("child")


def _descend(at: str, choices: dict[int, Column]) -> Column:
    chosen = None
    for node, winner in choices.items():
        test = F.col(at) == F.lit(node)
        chosen = F.when(test, winner) if chosen is None else chosen.when(test, winner)
    return chosen


def place(rows: DataFrame, key: list[str], tree: Tree, prefix: str = "") -> DataFrame:
    """Add ``region, rack, shard`` (int, with ``prefix`` before each name) to ``rows``.

    Only the key columns and the tree decide. Equal keys share a shard; null is a key like
    any other. Columns of those names that ``rows`` brings along are replaced, so keep the
    key under another name. Children of weight zero receive nothing.
    """
    if _weight(tree) <= 0:
        raise ValueError("the tree has no shard with a positive weight")
    region, rack, shard = (f"{prefix}{level}" for level in ("region", "rack", "shard"))
    if {region, rack, shard} & set(key):
        raise ValueError("a key column has the name of an output column")
    cols = [F.col(k) for k in key]
    live = {r: racks for r, racks in tree.items() if _weight(racks) > 0}
    racks = {rack_: shards for racks_ in live.values() for rack_, shards in racks_.items()
             if _weight(shards) > 0}
    return (rows.withColumn(region, _winner(cols, "region", live))
            .withColumn(rack, _descend(region, {r: _winner(cols, "rack", rs)
                                                for r, rs in live.items()}))
            .withColumn(shard, _descend(rack, {k: _winner(cols, "shard", s)
                                               for k, s in racks.items()})))
