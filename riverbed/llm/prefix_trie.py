"""Trie of the turns that conversations begin with in common.

Training on a trie instead of separate conversations spares the tokens of every shared
beginning.  For each node this tells how many conversations share it, and what its subtree
saves.  Subtree totals come from an Euler tour: a walk around the trie enters and leaves every
node once, so a subtree is what lies between its two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.list_ranking import distance_to_end, next_in_group, random_place, running
from riverbed.llm.texts import whole
from riverbed.sources.tables import staged

#: Turns of one conversation that are sorted together, by their number.
TURNS_PER_SLICE = 4_096
#: Conversation ids that are joined to one text before it is hashed.
IDS_PER_CHUNK = 4_096


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, at, role, text`` of ``turns(conv_id, turn, role, text)``: ``at`` counts a
    conversation's turns from zero, in order of turn (null first), role and text.

    Null roles and texts become empty.  Repeated turns are turns of their own; rows without a
    ``conv_id`` are left out.  Other columns are ignored.
    """
    turns = (turns.where("conv_id is not null")
             .select("conv_id", "turn", whole("role").alias("role"), whole("text").alias("text"))
             .withColumn("slice", F.floor(F.col("turn") / TURNS_PER_SLICE)))
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (turns.groupBy("conv_id", "slice").agg(F.count("*").alias("n"))
              .select("conv_id", "slice", F.sum("n").over(before).alias("start")).where("start > 0")
              .withColumnsRenamed({"conv_id": "of", "slice": "part"}))
    inside = Window.partitionBy("conv_id", "slice").orderBy("turn", "role", "text")
    return (turns.withColumn("at", F.row_number().over(inside) - 1)
            .join(starts, (F.col("conv_id") == F.col("of")) & F.col("slice").eqNullSafe(F.col("part")), "left")
            .select("conv_id", (F.col("at") + F.coalesce("start", F.lit(0))).alias("at"), "role", "text"))


def _hash_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ``ids`` of each node, whose rows follow each other in order."""
    node, digest = None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _endings(prefixes: DataFrame) -> DataFrame:
    """Per node ``(a, b)`` the hash of the conversations that end there."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.a", "end.b")
    chunks = last.groupBy("a", "b", F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (chunks.repartition("a", "b").sortWithinPartitions("a", "b", "chunk").select("a", "b", "ids")
            .mapInPandas(_hash_lists, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns(conv_id, at, role, text)`` as ``numbered_turns`` gives them.

    A node stands for a sequence of turns that at least one conversation begins with; the root
    stands for no turn.  ``conversations(conv_id)`` adds those without any turn, which end at the
    root; without any conversation there is no node.  Per node:

    ``conv_id`` (the smallest that begins so) and ``depth``, which together name it;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the nodes without children in its
    subtree, itself included; ``saved_tokens``, the bytes of its subtree's turns that conversations
    share with an earlier one; ``ends_sha256``, a hash of the ids of the conversations that end there.
    """
    # A turn is hashed with its place, so the combined hashes of a beginning name its node.
    marks = {name: F.xxhash64(F.lit(name), "at", "role", "text") for name in ("a", "b")}
    turns = staged(turns.select("conv_id", "at", F.octet_length("text").cast("long").alias("size"),
                                *[h.alias(n) for n, h in marks.items()],
                                *[h.alias(f"own_{n}") for n, h in marks.items()]), "turns")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("size"))
    prefixes = staged(
        running(turns, ["conv_id"], "at", ["a", "b"], "bit_xor")
        .select("conv_id", (F.col("at") + 1).cast("long").alias("depth"), "a", "b", "size",
                F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"))
        .unionByName(roots, allowMissingColumns=True), "beginnings")

    nodes = staged(prefixes.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "size", "parent_a", "parent_b")])
        .withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("node").alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"))
    nodes = staged(nodes.join(above, ["parent_a", "parent_b"], "left").drop("parent_a", "parent_b"), "nodes-with-parents")
    families = nodes.where("parent is not null").groupBy("parent").agg(
        F.count("*").alias("n_children"), F.min(F.struct(random_place("node"), "node"))["node"].alias("first_child"))
    nodes = staged(next_in_group(nodes, "parent", "node", "sibling")
                   .join(families.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"]), "families")

    # Arc 2n enters node n, arc 2n + 1 leaves it.
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    arcs = nodes.select(F.inline(F.array(
        F.struct(enter.alias("id"), F.coalesce(F.col("first_child") * 2, leave).alias("next")),
        F.struct(leave.alias("id"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next")))))
    places = distance_to_end(staged(arcs, "tour")).select(
        F.shiftright("id", 1).alias("node"), (F.col("id") % 2 == 0).alias("enters"), F.col("distance").alias("at"))
    values = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    totals = ["n_leaves", "saved_tokens"]
    weighted = places.join(values, "node").withColumns({c: F.when(F.col("enters"), F.col(c)).otherwise(0) for c in totals})
    summed = running(staged(weighted, "arcs"), [], "at", totals)
    subtrees = summed.groupBy("node").agg(*[F.sum(F.when(F.col("enters"), F.col(c)).otherwise(-F.col(c))).alias(c) for c in totals])
    return (nodes.join(subtrees, "node").join(_endings(prefixes), ["a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *totals,
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """``prefix_trie`` of a table ``conversations(conv_id, turn, role, text)``."""
    return prefix_trie(numbered_turns(conversations))
