"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Each document is a leaf: the SHA-256 of its fields, each written as its length and value. The leaves of
a source, in the order of doc_id, form a tree: every 16 neighbours become the digest of their
digests as text, until one is left. The sources' digests form the last tree in the same way.

A tree is stored in blocks: aligned subtrees of up to 4,096 leaves, one row each. The roots of one
level's blocks are the leaves of the next level's. Inside a block the nodes lie in the order of van
Emde Boas: the upper half of the levels first, then each subtree below it, each laid out the same
way. A node and its siblings are found by their address, and a path from leaf to root stays in few
pages whatever their size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FANOUT = 16
STEPS = 3  # levels of hashing in a full block
BLOCK = FANOUT**STEPS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The SHA-256 of a row's fields as lower-case hexadecimal text; a null field counts as "-"."""

    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)).cast("binary"), 256)


def write_manifest(docs: DataFrame, path: str) -> None:
    """Write the manifest of ``docs`` under ``path``: its leaves and the blocks of its trees.

    The columns of FIELDS count, others don't; any of them may be null. Rows with the same source and
    doc_id are ordered by digest. An empty table gives a manifest without leaves.
    """
    spark = docs.sparkSession
    docs.select(_tree(), "doc_id", leaf_digest().alias("digest")).write.parquet(f"{path}/digests")
    _number(spark.read.parquet(f"{path}/digests"), ["tree", "doc_id", "digest"], f"{path}/leaves")
    _build(spark, f"{path}/leaves", f"{path}/blocks")
    sources = _roots(spark, f"{path}/blocks").select(F.lit("").alias("tree"), F.col("tree").alias("source"), "level", "digest")
    _number(sources, ["tree", "source"], f"{path}/sources")
    _build(spark, f"{path}/sources", f"{path}/source_blocks")


def verify(docs: DataFrame, path: str) -> DataFrame:
    """Check every row of ``docs`` against the manifest at ``path``.

    Returns doc_id; leaf, subroot (its source's digest), root and proof_sha256 (the digest of all its
    siblings) as the manifest has them; folded_root, put together from the row as it is now and those
    siblings; and verified, whether that equals root. A row whose source and doc_id the manifest lacks
    comes back with nulls and is not verified. Rows that share both are matched in the order of their digests.
    """
    spark = docs.sparkSession
    same = Window.partitionBy("tree", "doc_id").orderBy("digest")
    now = docs.select(_tree(), "doc_id", leaf_digest().alias("digest")).withColumn("again", F.row_number().over(same))
    known = spark.read.parquet(f"{path}/leaves").withColumn("again", F.row_number().over(same)).drop("digest", "n")
    known = known.withColumnsRenamed({"doc_id": "known_id", "tree": "known_tree", "again": "known_again"})
    equal = (now.tree == known.known_tree) & now.doc_id.eqNullSafe(known.known_id) & (now.again == known.known_again)
    block = (F.col("place") / BLOCK).cast("long").alias("block")
    asked = now.join(known, equal, "left").groupBy("tree", block).agg(
        F.collect_list(F.struct((F.col("place") % BLOCK).cast("int").alias("at"), "doc_id", "digest")).alias("asked")
    )

    top = _roots(spark, f"{path}/source_blocks").select("tree", "level", F.lit("").alias("subroot"), F.col("digest").alias("root"))
    places = _below(_lowest(spark, f"{path}/source_blocks", top.withColumn("above", F.array().cast(_SIBLINGS))))
    sources = spark.read.parquet(f"{path}/sources").select(F.col("place").alias("block"), F.col("source").alias("tree"), "level", F.col("digest").alias("subroot"))
    starts = places.drop("tree", "subroot").join(sources, "block").drop("block")
    blocks = _lowest(spark, f"{path}/blocks", starts)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return asked.join(blocks, ["tree", "block"], "left").select("asked", "n", "nodes", "above", "subroot", "root").mapInArrow(_prove, schema)


def _tree() -> Column:
    """A source's name as the key of its tree; a null source comes before all others."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")


def _number(rows: DataFrame, order: list[str], path: str) -> None:
    """Write ``rows`` with ``place``, their number within their tree by ``order``, and ``n``, the tree's size.

    The rows are sorted over all tasks, so a large tree is spread over many. Each task's rows of a
    tree are counted, and the counts summed up, to know where a task's first row stands.
    """
    line = F.monotonically_increasing_id()
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn("part", F.shiftright(line, 33)).withColumn("line", line).write.parquet(f"{path}_sorted")
    ordered = rows.sparkSession.read.parquet(f"{path}_sorted")
    parts = ordered.groupBy("tree", "part").agg(F.count("*").alias("size"), F.min("line").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    numbered = ordered.join(parts, ["tree", "part"]).withColumn("place", F.col("line") + F.col("shift"))
    numbered.drop("part", "line", "shift").write.parquet(path)


def _build(spark: SparkSession, leaves: str, path: str) -> None:
    """Write the blocks of all trees, level by level, until each tree has a single one on its highest."""
    nodes, level = spark.read.parquet(leaves), 0
    while level == 0 or nodes.take(1):
        rows = nodes.groupBy("tree", "n", (F.col("place") / BLOCK).cast("long").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("own")
        )
        schema = "tree string, tree_n long, block long, n int, nodes binary, digest string"
        built = rows.select("tree", "n", "block", "own.digest").mapInArrow(_build_blocks, schema)
        built.write.parquet(f"{path}/level={level}")
        large = spark.read.parquet(f"{path}/level={level}").where(F.col("tree_n") > BLOCK)
        nodes = large.select("tree", F.col("block").alias("place"), F.ceil(F.col("tree_n") / BLOCK).alias("n"), "digest")
        level += 1


def _roots(spark: SparkSession, path: str) -> DataFrame:
    """Each tree's highest block: its level and digest."""
    return spark.read.parquet(path).where(F.col("tree_n") <= BLOCK).select("tree", "level", "digest")


_SIBLINGS = "array<struct<before: string, after: string>>"


def _lowest(spark: SparkSession, path: str, starts: DataFrame) -> DataFrame:
    """The blocks of level 0 with ``above``: the siblings on the way from their root to the manifest's.

    ``starts`` has a row for each tree: the level of its highest block and what is above that.
    """
    starts = starts.withColumn("block", F.lit(0).cast("long"))
    level = starts.agg(F.max("level")).first()[0] or 0
    above = starts.where(F.col("level") == level).drop("level")
    while True:
        blocks = spark.read.parquet(f"{path}/level={level}").select("tree", "block", "n", "nodes").join(above, ["tree", "block"])
        if level == 0:
            return blocks
        level -= 1
        above = _below(blocks).unionByName(starts.where(F.col("level") == level).drop("level"))


def _below(blocks: DataFrame) -> DataFrame:
    """What lies above each leaf of ``blocks``, which is the root of a block one level below."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, n = _Block(row["n"], row["nodes"]), row["n"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "tree": [row["tree"]] * n,
                        "block": pa.array(range(row["block"] * BLOCK, row["block"] * BLOCK + n), pa.int64()),
                        "above": pa.array([block.siblings(at) + row["above"] for at in range(n)], siblings),
                        "subroot": [row["subroot"]] * n,
                        "root": [row["root"]] * n,
                    }
                )

    siblings = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return blocks.mapInArrow(run, f"tree string, block long, above {_SIBLINGS}, subroot string, root string")


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of a full subtree lie, in the order of van Emde Boas: an array for each level from the top."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    start, size = sum(map(len, upper)), sum(map(len, lower))
    subtrees = start + size * np.arange(FANOUT ** len(upper))
    return upper + [(subtrees[:, None] + own).ravel() for own in lower]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _steps(n: int) -> int:
    """Levels of hashing that leave one of ``n`` nodes."""
    steps = 0
    while FANOUT**steps < n:
        steps += 1
    return steps


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, tree_n, block, own in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            steps = STEPS if tree_n > BLOCK else _steps(tree_n)
            places = addresses(steps + 1)
            nodes = np.zeros((sum(map(len, places)), 32), dtype=np.uint8)
            level = own
            for depth in range(steps, -1, -1):
                nodes[places[depth][: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
                if depth:
                    level = [_digest("".join(level[i : i + FANOUT])) for i in range(0, len(level), FANOUT)]
            row = {"tree": tree, "tree_n": tree_n, "block": block, "n": len(own), "nodes": nodes.tobytes(), "digest": level[0]}
            yield pa.RecordBatch.from_pylist([row], _BLOCK_FIELDS)


_BLOCK_FIELDS = pa.schema(
    [("tree", pa.string()), ("tree_n", pa.int64()), ("block", pa.int64()), ("n", pa.int32()), ("nodes", pa.binary()), ("digest", pa.string())]
)


class _Block:
    """A stored block's levels, from its leaves up, as hexadecimal text."""

    def __init__(self, n: int, nodes: bytes):
        table = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
        steps = next(i for i in range(STEPS + 1) if sum(map(len, addresses(i + 1))) == len(table))
        self.levels = []
        for places in reversed(addresses(steps + 1)):
            text = table[places[:n]].tobytes().hex()
            self.levels.append([text[i : i + 64] for i in range(0, len(text), 64)])
            n = -(-n // FANOUT)

    def siblings(self, at: int) -> list[dict[str, str]]:
        """The digests before and after a leaf's node in its run, for each level below the block's root."""
        found = []
        for level in self.levels[:-1]:
            run = at // FANOUT * FANOUT
            found.append({"before": "".join(level[run:at]), "after": "".join(level[at + 1 : run + FANOUT])})
            at //= FANOUT
        return found


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            block = row["nodes"] and _Block(row["n"], row["nodes"])
            out = []
            for asked in row["asked"]:
                if not block:
                    out.append({"doc_id": asked["doc_id"], "verified": False})
                    continue
                siblings = block.siblings(asked["at"]) + row["above"]
                folded = asked["digest"]
                for level in siblings:
                    folded = _digest(level["before"] + folded + level["after"])
                out.append(
                    {
                        "doc_id": asked["doc_id"],
                        "leaf": block.levels[0][asked["at"]],
                        "subroot": row["subroot"],
                        "root": row["root"],
                        "proof_sha256": _digest("".join(level["before"] + level["after"] for level in siblings)),
                        "folded_root": folded,
                        "verified": folded == row["root"],
                    }
                )
            fields = [("doc_id", batch.schema.field("asked").type.value_type.field("doc_id").type)]
            fields += [(name, pa.string()) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
            yield pa.RecordBatch.from_pylist(out, pa.schema([*fields, ("verified", pa.bool_())]))
