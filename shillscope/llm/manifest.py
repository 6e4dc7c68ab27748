"""A Merkle manifest of a document table: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a source, by doc_id, form a tree in which every FANOUT
consecutive nodes have one parent; the tops of these trees, by source, form the last tree,
whose top is the root. Nodes are hashed by time-forward processing: a priority queue in
the order of the node labels hands each digest to the parent, and a second sweep in
reverse order hands each node the part of the proof that lies above it. Spark's sorted
shuffle is the outer queue, which spills to disk: it hands over stretches of FANOUT**HEIGHT
neighbours, and within a stretch the queue is a heap. No task holds more than a stretch.

A proof is text: for each level, from the leaf up, the digests left of the own one, ``|``,
those right of it, and ``;``. ``folded`` works out the root from a leaf digest and a proof.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shillscope.llm.batches import map_texts
from shillscope.operators.ordering import MID, PID, sorted_checkpoint
from shillscope.sources.tables import new_workspace, stage_table

FANOUT = 3
#: Levels that one task climbs at once.
HEIGHT = 7
STRETCH = FANOUT**HEIGHT
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its UTF-8 byte count, ``:`` and its text; ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_above(nodes: int) -> int:
    """Levels between the lowest nodes of a tree and its top."""
    level = 0
    while nodes > 1:
        nodes, level = -(-nodes // FANOUT), level + 1
    return level


def sweep_up(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top digest of a stretch, and the children's digests of every node by (level, place)."""
    queue = [(0, i, d) for i, d in enumerate(digests)]
    runs: dict[tuple[int, int], list[str]] = {}
    while queue[0][0] < levels:
        level, place, digest = heapq.heappop(queue)
        run = [digest]
        while len(run) < FANOUT and queue and queue[0][0] == level and queue[0][1] // FANOUT == place // FANOUT:
            run.append(heapq.heappop(queue)[2])
        runs[level + 1, place // FANOUT] = run
        heapq.heappush(queue, (level + 1, place // FANOUT, sha256("".join(run).encode()).hexdigest()))
    return queue[0][2], runs


def sweep_down(runs: dict[tuple[int, int], list[str]], levels: int, above: str) -> list[str]:
    """The proof of every lowest node of a stretch; ``above`` is the part above its top."""
    queue, proofs = [(-levels, 0, above)], []
    while queue:
        level, place, suffix = heapq.heappop(queue)
        if level == 0:
            proofs.append(suffix)
            continue
        run = runs[-level, place]
        for i in range(len(run)):
            own = f"{''.join(run[:i])}|{''.join(run[i + 1:])};{suffix}"
            heapq.heappush(queue, (level + 1, place * FANOUT + i, own))
    return proofs


def whole_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Sorted batches regrouped so that each table holds whole stretches, with their bounds."""
    held = None

    def bounds(table: pa.Table) -> list[tuple[int, int]]:
        keys = list(zip(table["tree"].to_pylist(), table["stretch"].to_pylist()))
        cuts = [0, *[i for i in range(1, len(keys)) if keys[i] != keys[i - 1]], len(keys)]
        return list(zip(cuts[:-1], cuts[1:]))

    for batch in batches:
        if batch.num_rows == 0:
            continue
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        found = bounds(held)
        if len(found) > 1:
            yield held.slice(0, found[-1][0]), found[:-1]
            held = held.slice(found[-1][0])
    if held is not None:
        yield held, bounds(held)


def by_stretch(nodes: DataFrame) -> DataFrame:
    """Nodes dealt out by stretch and sorted within it; a null place comes first."""
    return nodes.repartition("tree", "stretch").sortWithinPartitions("tree", "stretch", "place")


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """rows with ``place`` (from 0, by ``order``) and ``nodes`` (the count) within each tree.

    Rows are sorted over range partitions. What a partition adds to the places in later
    ones is worked out from one row per partition and tree, so no tree is in one task.
    """
    ranked = sorted_checkpoint(rows, [F.col(tree), *[F.col(c).asc_nulls_first() for c in order]])
    parts = ranked.groupBy(PID, tree).agg(F.min(MID).alias("_first"), F.count(F.lit(1)).alias("_n"))
    one = Window.partitionBy(tree)
    before = one.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(PID, tree, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(one).alias("nodes"))
    place = F.col("_before") + F.col(MID) - F.col("_first")
    return ranked.join(parts, [PID, tree]).withColumn("place", place).drop(PID, MID, "_first", "_before")


def with_stretch(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("stretch", F.floor(F.col("place") / STRETCH).cast("long"))


def tops(nodes: DataFrame) -> DataFrame:
    """The nodes HEIGHT levels up, or the top of a tree with fewer levels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_stretches(batches):
            digests, counts = table["digest"].to_pylist(), table["nodes"].to_pylist()
            made = [sweep_up(digests[a:b], min(HEIGHT, levels_above(counts[a])))[0] for a, b in bounds]
            firsts = table.select(["tree", "stretch", "nodes"]).take(pa.array([a for a, _ in bounds]))
            above = pa.array([-(-n // STRETCH) for n in firsts["nodes"].to_pylist()], pa.int64())
            columns = [firsts["tree"].combine_chunks(), firsts["stretch"].combine_chunks(), above, pa.array(made, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "place", "nodes", "digest"])

    return map_texts(by_stretch(nodes.select("tree", "stretch", "place", "nodes", "digest")), run, "tree string, place long, nodes long, digest string")


def climb(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes of all trees every HEIGHT levels, lowest first; the last table has each tree's top."""
    rounds = [with_stretch(nodes)]
    while (rounds[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        rounds.append(with_stretch(stage_table(tops(rounds[-1]), f"{folder}/{len(rounds)}")))
    return rounds


def deliver(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes with ``proof`` and ``top``, from ``above``: tree, proof and top of each tree."""
    if len(rounds) == 1:
        return rounds[0].join(above, "tree")
    told = above.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(rounds[:-1]):
        told = hand_down(nodes, told)
    return told


def hand_down(nodes: DataFrame, told: DataFrame) -> DataFrame:
    """nodes with ``proof`` and ``top``, from those of the nodes HEIGHT levels up."""
    message = told.select("tree", F.col("place").alias("stretch"), "proof", "top")
    sent = nodes.unionByName(message, allowMissingColumns=True)
    kept = sent.columns[:-2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_stretches(batches):
            digests, counts = table["digest"].to_pylist(), table["nodes"].to_pylist()
            first = table.take(pa.array([a for a, _ in bounds]))
            for (a, b), above, top in zip(bounds, first["proof"].to_pylist(), first["top"].to_pylist()):
                levels = min(HEIGHT, levels_above(counts[a + 1]))
                proofs = sweep_down(sweep_up(digests[a + 1 : b], levels)[1], levels, above)
                part = table.slice(a + 1, b - a - 1).select(kept)
                part = part.append_column("proof", pa.array(proofs, pa.string())).append_column("top", pa.array([top] * len(proofs), pa.string()))
                yield from part.combine_chunks().to_batches()

    return map_texts(by_stretch(sent), run, sent.schema)


def build_manifest(leaves: DataFrame) -> DataFrame:
    """leaves (doc_id, source, leaf, and any columns to keep) with subroot, root and proof.

    Leaves ascend by doc_id within a source, null first; rows with equal doc_id by digest.
    Sources ascend by their UTF-8 bytes, null first. An empty table gives an empty one.
    """
    spark, folder = leaves.sparkSession, new_workspace(leaves.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    nodes = leaves.select(tree.alias("tree"), F.col("doc_id").alias("key"), F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    sources = climb(placed(stage_table(nodes, f"{folder}/leaves"), "tree", ["key", "digest"]), f"{folder}/sources")
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    whole = climb(placed(subroots, "tree", ["key"]), f"{folder}/whole")
    root = [("", "", r["digest"]) for r in whole[-1].limit(1).collect()]
    told = deliver(whole, spark.createDataFrame(root, "tree string, proof string, top string"))
    told = stage_table(told.select(F.col("key").alias("tree"), "proof", F.concat("digest", "top").alias("top")), f"{folder}/subroots")
    halves = [F.substring("top", 1, 64).alias("subroot"), F.substring("top", 65, 64).alias("root")]
    return deliver(sources, told).select("row.*", *halves, "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and a proof lead to."""

    def step(digest: Column, level: Column) -> Column:
        sides = F.split(level, "\\|")
        return F.sha2(F.concat(sides[0], digest, sides[1]), 256)

    return F.aggregate(F.filter(F.split(proof, ";"), lambda x: x != ""), leaf, step)


def tampered_text(doc_id: Column, text: Column) -> Column:
    """text without its line breaks, for about half of all documents."""
    return F.when(F.crc32(doc_id.cast("string").cast("binary")) % 2 == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)


def manifest_report(docs: DataFrame) -> DataFrame:
    """Digests and proof of every document, and whether its proof holds after tampering.

    Tampering takes the line breaks out of the texts of about half of all documents. Nulls
    in any column have their own mark in the digest; a null text stays null. Repeated rows
    are leaves of their own. A document alone in the only source has an empty proof.
    """
    fields = {c: F.col(c) for c in FIELDS}
    given = fields | {"text": tampered_text(fields["doc_id"], fields["text"])}
    leaves = docs.select("doc_id", "source", leaf_digest(list(fields.values())).alias("leaf"), leaf_digest(list(given.values())).alias("found"))
    made = build_manifest(leaves).withColumn("folded_root", folded(F.col("found"), F.col("proof")))
    return made.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.translate("proof", "|;", ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
