"""Merkle manifest: one digest that stands for a whole dataset, and proofs.

Every row becomes a leaf, the digest of its fields. Per tree, runs of up to 16
consecutive nodes become their joint digest, until one node remains. The store
is addressed by content: it maps a digest to its children. A proof is found by
descent: a request for a leaf starts at the root, its rank's base-16 digits say
which child to follow, and the children not followed are collected on the way.
Reversed, they lead from the leaf to the root. Requests whose first digits agree
descend as one row and part where their digits differ, so a descent moves about
as many rows as the trees have inner nodes.
"""

from __future__ import annotations

import functools
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import in_order, running_start, staged, table

FANOUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PATH = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal."""
    return F.sha2(text, 256)


def leaf_of(fields: list[Column]) -> Column:
    """A row's leaf: each field as its length in UTF-8 bytes, a colon and its
    value, or as ``-`` where it is null, so that no two rows read alike."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest(F.concat(*parts))


@dataclass
class Forest:
    """Merkle trees over ranked leaves.

    ``levels[k]`` maps digests to children for the nodes ``k + 1`` steps above
    the leaves; ``roots`` has tree, root and height, one row per tree."""

    levels: list[DataFrame]
    roots: DataFrame


def ranked(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``rank``, from 0 within each ``tree``, by ``order``. Rows are sorted
    in ranges, so a tree with most of the rows is spread over many tasks."""
    ordered = in_order(rows.withColumn("one", F.lit(1)), ["tree", *order], name)
    numbered = running_start(ordered, "one", order, "tree").withColumnRenamed("start", "rank")
    return staged(numbered.drop("one", "part"), name)


def grow(leaves: DataFrame, name: str) -> Forest:
    """Build the trees of ``leaves`` (tree, rank, node). ``tree`` is never null.
    A tree of one leaf has that leaf as its root, at height 0."""
    size = (leaves.agg(F.max("rank")).first()[0] or 0) + 1
    nodes, levels, roots = leaves, [], []
    while size > 1 or not levels:
        in_rank = F.array_sort(F.collect_list(F.struct("rank", "node")))
        runs = (nodes.groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("rank"))
                .agg(in_rank["node"].alias("children"))
                .withColumn("lone", (F.col("rank") == 0) & (F.size("children") == 1)))  # the root of its tree
        node = F.when(F.col("lone"), F.get("children", F.lit(0))).otherwise(digest(F.array_join("children", "")))
        runs = staged(runs.withColumn("node", node), name)
        roots.append(runs.where("lone"))
        nodes = runs.where("not lone")
        levels.append(nodes.select("node", "children"))
        size = -(-size // FANOUT)
    found = [r.select("tree", F.col("node").alias("root"), F.lit(h).alias("height"))
             for h, r in enumerate([*roots, nodes])]
    return Forest(levels, functools.reduce(DataFrame.unionByName, found))


def with_siblings(path: str, digit: Column) -> Column:
    """``path`` with one more step: the children beside the one at ``digit``."""
    left, right = F.slice("children", F.lit(1), digit), F.slice("children", digit + 2, F.size("children"))
    step = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
    return F.concat(path, F.array(step)).alias("path")


def descend(forest: Forest, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the way to every requested leaf. Returns ``requests`` plus ``root``,
    its tree's root, ``found``, the leaf's digest, and ``path``: its siblings to
    the left and to the right at each step from the leaf up.

    ``requests`` has tree, rank and columns of its own; ``starts`` has tree,
    root, height and ``above``, the path that leads on from the tree's root.
    A request for a leaf that doesn't exist gives no row."""
    begun = starts.select("tree", "root", "height", F.lit(0).cast("long").alias("prefix"), F.col("root").alias("node"),
                          F.reverse("above").alias("path"))
    own = [c for c in requests.columns if c != "tree"]
    batches = (requests.groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("prefix"))
               .agg(F.collect_list(F.struct(*own)).alias("requests")))
    top = len(forest.levels)
    at = begun.where(F.col("height") == top)
    for level in range(top, 0, -1):
        store = forest.levels[level - 1].dropDuplicates(["node"])  # equal runs of equal rows share a record
        at = at.join(store, "node")
        if level > 1:
            wanted = batches.select("tree", F.floor(F.col("prefix") / FANOUT ** (level - 2)).alias("prefix")).distinct()
            parted = at.select("tree", "root", "height", "path", "children", F.col("prefix").alias("above"),
                               F.posexplode("children").alias("digit", "node"))
            at = (parted.withColumn("prefix", F.col("above") * FANOUT + F.col("digit"))
                  .join(wanted, ["tree", "prefix"], "left_semi")
                  .select("tree", "root", "height", "prefix", "node", with_siblings("path", F.col("digit")))
                  .unionByName(begun.where(F.col("height") == level - 1)))
    digit = (F.col("r.rank") % FANOUT).cast("int")
    reached = (at.join(batches, ["tree", "prefix"])
               .select("tree", "root", "path", "children", F.explode("requests").alias("r"))
               .where(digit < F.size("children"))
               .select("tree", "r.*", "root", F.get("children", digit).alias("found"), with_siblings("path", digit)))
    lone = (requests.where("rank = 0").select("tree", F.struct(*own).alias("r"))
            .join(begun.where("height = 0"), "tree")
            .select("tree", "r.*", "root", F.col("node").alias("found"), "path"))
    return reached.unionByName(lone).withColumn("path", F.reverse("path"))


def folded(leaf: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate("path", leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def manifest(rows: DataFrame, source: str, order: str) -> tuple[str | None, DataFrame]:
    """The dataset's root digest, and every row with its proof.

    ``rows`` has ``leaf``, a source and an order column, and columns of its own.
    Each source has a tree of its leaves by ``order``, ties by leaf; the
    sources' roots, a null source first, then by name, are the leaves of the top
    tree. Adds subroot, root and ``path``, in place of any columns of these names.
    Rows equal in everything keep a place each; an empty table has no root."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    kept = F.struct(*[c for c in rows.columns if c not in ("subroot", "root", "path")])
    leaves = ranked(rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col("leaf").alias("node"),
                                kept.alias("row")), ["order", "node"], "leaves")
    sources = grow(leaves.select("tree", "rank", "node"), "nodes")
    subroots = sources.roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("node"), "height")
    subroots = ranked(subroots, ["of"], "subroots")
    top = grow(subroots.select("tree", "rank", "node"), "top")
    root = (top.roots.first() or {"root": None})["root"]
    above = descend(top, top.roots.withColumn("above", F.array().cast(PATH)), subroots)
    starts = above.select(F.col("of").alias("tree"), F.col("node").alias("root"), "height", F.col("path").alias("above"))
    proofs = descend(sources, staged(starts, "starts"), leaves.select("tree", "rank", "row"))
    return root, proofs.select("row.*", F.col("root").alias("subroot"), F.lit(root).cast("string").alias("root"), "path")


def tampered(text: Column) -> Column:
    """The text with its letters A to Z in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the corpus manifest, and whether its proof still
    holds after a check text of every fifth document was altered.

    Null fields are part of a leaf, so they can't be confused with empty ones."""
    docs = table(spark, root, "documents", *FIELDS)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    changed = F.when(chosen, leaf_of([*map(F.col, FIELDS[:-1]), tampered(F.col("text"))]))
    leaves = docs.select("doc_id", "source", leaf_of([*map(F.col, FIELDS)]).alias("leaf"), changed.alias("changed"))
    _, proofs = manifest(staged(leaves, "leaves"), "source", "doc_id")
    siblings = F.transform("path", lambda step: F.concat(step["left"], step["right"]))
    return (proofs.select("doc_id", "leaf", "subroot", "root", digest(F.array_join(siblings, "")).alias("proof_sha256"),
                          folded(F.coalesce("changed", "leaf")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
