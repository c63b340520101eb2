"""Iterative graph expansion over edge DataFrames.

Recursive queries are run as a frontier loop of joins.  Each round's frontier is
checkpointed to the shared checkpoint folder, which cuts the lineage (a lost
executor recomputes one round, not the whole recursion) and keeps plans small.
The loop stops when a round adds nothing; every path is simple, so it always ends.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root


def iterate_frontier(start: DataFrame, step: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
    """Run ``step`` from ``start`` until it yields no rows; return every round's rows."""
    checkpoint_root(start.sparkSession)
    frontier = start.checkpoint(eager=True)
    rounds = [frontier]
    while True:
        nxt = step(frontier).checkpoint(eager=True)
        if nxt.isEmpty():
            return rounds
        rounds.append(nxt)
        frontier = nxt


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _bit(number: str) -> Column:
    """The bit that stands for ``number`` within its word of 64."""
    return F.expr(f"shiftleft(1L, int({number} & 63))")


def _numbered(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Every end of an edge with a number of its own.  Ends of one scope follow each
    other, so that their numbers fill whole words of 64."""
    key = [*scope, "id"]
    ends = edges.select(*scope, F.col("_s").alias("id")).unionByName(edges.select(*scope, F.col("_d").alias("id")))
    return ends.distinct().repartitionByRange(*key).sortWithinPartitions(*key).withColumn(
        "number", F.monotonically_increasing_id()
    ).checkpoint(eager=True)


def shortest_reach(edges: DataFrame, scope: list[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """Every (scope, source, target) reachable by one or more edges, with the
    shortest hop count.

    Targets are kept as bits: one row holds up to 64 targets of a source, those whose
    numbers share a ``word``.  What a node first reached in one round, every node with an
    edge to it reaches in the next, unless it did before; so a round passes on only what
    was new in the last one, and cycles end the search.  Nothing is followed from a NULL
    target or in a NULL scope, as NULL equals no other value."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(*scope, F.col(src).alias("_s"), F.col(dst).alias("_d")).distinct().checkpoint(eager=True)
    nodes = _numbered(e, scope)

    def with_number(rows: DataFrame, end: str, name: str) -> DataFrame:
        r, n = rows.alias("r"), nodes.alias("n")
        same = [F.col(f"r.{c}").eqNullSafe(F.col(f"n.{c}")) for c in scope] + [F.col(f"r.{end}").eqNullSafe(F.col("n.id"))]
        return r.join(n, same).select("r.*", F.col("n.number").alias(name))

    known = reduce(and_, [F.col(c).isNotNull() for c in [*scope, "_d"]])
    links = with_number(with_number(e, "_s", "source"), "_d", "via").select(
        "source", "via", known.alias("known")
    ).checkpoint(eager=True)
    followed = links.where("known").select("source", "via")

    no_bits = F.lit(0).cast("long")
    reached = links.groupBy("source", F.shiftright("via", 6).alias("word")).agg(
        F.bit_or(_bit("via")).alias("new")
    ).withColumn("seen", no_bits).checkpoint(eager=True)
    last = reached.where("new <> 0").drop("seen")
    rounds = [last.withColumn("hops", F.lit(1))]
    while not last.isEmpty():
        before = reached.select("source", "word", F.expr("seen | new").alias("seen"), no_bits.alias("new"))
        further = followed.join(last.withColumnRenamed("source", "via"), "via").select(
            "source", "word", no_bits.alias("seen"), "new"
        )
        reached = before.unionByName(further).groupBy("source", "word").agg(
            F.bit_or("seen").alias("seen"), F.bit_or("new").alias("new")
        ).withColumn("new", F.expr("new & ~seen")).checkpoint(eager=True)
        last = reached.where("new <> 0").drop("seen")
        rounds.append(last.withColumn("hops", F.lit(len(rounds) + 1)))

    sources = nodes.select(*scope, F.col("id").alias("source_id"), F.col("number").alias("source"))
    words = nodes.groupBy(F.shiftright("number", 6).alias("word")).agg(
        F.collect_list(F.struct(_bit("number").alias("bit"), F.col("id").alias("target_id"))).alias("targets")
    )
    return union_all(rounds).join(sources, "source").join(words, "word").select(
        *scope, "source_id", "hops", "new", F.inline("targets")
    ).where("new & bit <> 0").select(*scope, "source_id", "target_id", "hops")
