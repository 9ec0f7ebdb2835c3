"""A Merkle manifest of a dataset: one root hash over all documents, and a proof for each of them.

The documents of each source are the leaves of one tree, and the roots of the sources are those of a last
tree. Every node hashes up to 16 neighbouring nodes below it. The built levels are stored as runs of
neighbours linked to the node above, and a recursive query climbs these links from the leaves to the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from plateline.llm.scratch import Scratch

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree over the roots of all sources. Trees of sources are named by `_tree`, never empty.
TOP = ""

#: Leaves that share a run climb together, since they have the same siblings from there on: `folded` has
#: one hash for each of them, `proof` the siblings met so far, `node` the stored hash of the node reached.
CLIMB_SQL = """
WITH RECURSIVE climb (pack, folded, proof, subroot, node, up_tree, up_level, up_run, up_slot) AS (
  SELECT pack, folded, X'', CAST(NULL AS BINARY), node, up_tree, up_level, up_run, up_slot FROM {packs}
  UNION ALL
  SELECT pack, transform(folded, f -> unhex(sha2(concat(before, lower(hex(f)), after), 256))), concat(proof, unhex(concat(before, after))),
         subroot, node, up_tree, up_level, up_run, up_slot
  FROM (SELECT c.pack, c.folded, c.proof, r.node, r.up_tree, r.up_level, r.up_run, r.up_slot,
               CASE WHEN r.tree = '' AND r.level = 0 THEN c.node ELSE c.subroot END AS subroot,
               lower(array_join(transform(slice(r.members, 1, c.up_slot), m -> hex(m)), '')) AS before,
               lower(array_join(transform(slice(r.members, c.up_slot + 2, size(r.members)), m -> hex(m)), '')) AS after
        FROM climb c JOIN {runs} r ON c.up_tree = r.tree AND c.up_level = r.level AND c.up_run = r.run)
)
SELECT pack, folded, proof, coalesce(subroot, node) AS subroot, node AS root FROM climb WHERE up_tree IS NULL LIMIT ALL
"""


def _text(hashed: Column) -> Column:
    """Digests are stored as 32 bytes, and hashed again as hexadecimal text."""
    return F.lower(F.hex(hashed))


def _joined(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, _text), "")


def record_hash(*fields: Column) -> Column:
    """SHA-256 of a record's fields, each as its length in bytes, a colon and its value, or `-` if null."""
    cells = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*cells), 256)


def _tree(source: Column) -> Column:
    """The name of a source's tree; names sort as the sources do, null first."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("-"))


def _numbered(scratch: Scratch, rows: DataFrame, name: str, *order: str) -> DataFrame:
    """`rows` with `pos`, their place in their tree from 0, and `size`, the rows of the tree.

    Rows are sorted across partitions. Only the counts of each partition's trees are added up in a window.
    """
    placed = scratch.save(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                          .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()), name)
    counts = placed.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    counts = counts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return (placed.join(counts, ["tree", "_part"]).withColumn("pos", F.col("_row") + F.col("_shift"))
            .drop("_row", "_part", "_shift"))


def _runs(nodes: DataFrame, *extra: Column) -> DataFrame:
    """Runs of neighbouring nodes (tree, level, pos, size, hash) with the hash of the node above them."""
    member = F.struct("pos", "hash")
    found = (nodes.groupBy("tree", "level", F.floor(F.col("pos") / FANOUT).alias("run"))
             .agg(F.first("size").alias("size"), F.array_sort(F.collect_list(member)).alias("members"), *extra)
             .withColumn("members", F.col("members.hash")))
    return found.withColumn("node", F.when(F.col("size") == 1, F.col("members")[0]).otherwise(F.unhex(F.sha2(_joined(F.col("members")), 256))))


def _levels(scratch: Scratch, runs: DataFrame, name: str) -> list[DataFrame]:
    """`runs` of the lowest level, and those of all levels above them."""
    levels = [runs]
    while not (split := levels[-1].filter(F.col("size") > FANOUT)).isEmpty():
        nodes = split.select("tree", (F.col("level") + 1).alias("level"), F.col("run").alias("pos"),
                             F.ceil(F.col("size") / FANOUT).alias("size"), F.col("node").alias("hash"))
        levels.append(scratch.save(_runs(nodes), f"{name}_{len(levels)}"))
    return levels


def _linked(runs: DataFrame, subroots: DataFrame) -> DataFrame:
    """`runs` with the place of their node in the run above: of their own tree, or of the top tree for a subroot."""
    inner = runs.filter(F.col("size") > FANOUT).select(
        "*", F.col("tree").alias("up_tree"), (F.col("level") + 1).alias("up_level"), F.col("run").alias("_place"))
    places = subroots.filter("size > 1").select(F.col("of").alias("tree"), F.lit(TOP).alias("up_tree"), F.lit(0).alias("up_level"), F.col("pos").alias("_place"))
    last = runs.filter(F.col("size") <= FANOUT).join(places, "tree", "left")
    return (inner.unionByName(last).withColumn("up_run", F.floor(F.col("_place") / FANOUT))
            .withColumn("up_slot", (F.col("_place") % FANOUT).cast("int")).drop("_place"))


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """The path of each leaf to the root, from `leaves` (doc_id, source, leaf, claimed).

    Leaves are ordered by doc_id, null first, then by hash within their source. The result has doc_id, leaf,
    subroot (of the source), root, proof (the siblings' hashes from the leaf up, left to right) and
    folded_root: the root that `claimed`, the hash a reader computes now, gives with the stored siblings.
    A lone leaf is its source's subroot, and a lone subroot is the root. No leaves give no rows.
    """
    scratch = Scratch(leaves.sparkSession, "manifest")
    numbered = _numbered(scratch, leaves.select(_tree(F.col("source")).alias("tree"), "doc_id", F.unhex("leaf").alias("hash"), F.unhex("claimed").alias("claimed")),
                         "leaves", "doc_id", "hash")
    packs = scratch.save(_runs(numbered.withColumn("level", F.lit(0)), F.array_sort(F.collect_list(F.struct("pos", "doc_id", "claimed"))).alias("leaves"))
                         .withColumn("pack", F.monotonically_increasing_id()), "packs")
    levels = _levels(scratch, packs, "runs")
    ends = [r.filter(F.col("size") <= FANOUT).select(F.lit(TOP).alias("tree"), F.col("tree").alias("of"), F.col("node").alias("hash")) for r in levels]
    subroots = scratch.save(_numbered(scratch, reduce(DataFrame.unionByName, ends), "ends", "of"), "subroots")
    top = _levels(scratch, scratch.save(_runs(subroots.withColumn("level", F.lit(0))), "top_0"), "top")
    runs = scratch.save(_linked(reduce(DataFrame.unionByName, levels[1:] + top), subroots), "linked")

    def others(x: Column) -> tuple[Column, Column]:
        place = (x["pos"] % FANOUT).cast("int")
        return _joined(F.slice("members", 1, place)), _joined(F.slice("members", place + 2, F.size("members")))

    def fold(x: Column) -> Column:
        before, after = others(x)
        return F.when(F.col("size") == 1, x["claimed"]).otherwise(F.unhex(F.sha2(F.concat(before, _text(x["claimed"]), after), 256)))

    start = _linked(packs, subroots).withColumn("folded", F.transform("leaves", fold))
    climbed = leaves.sparkSession.sql(CLIMB_SQL, packs=start, runs=runs)
    leaf = F.col("x.leaves")
    return (climbed.join(packs.select("pack", "members", "leaves"), "pack")
            .select("*", F.explode(F.arrays_zip("leaves", "folded", F.col("members").alias("hash"))).alias("x"))
            .select(leaf["doc_id"].alias("doc_id"), _text(F.col("x.hash")).alias("leaf"), _text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"),
                    F.concat(*others(leaf), _text(F.col("proof"))).alias("proof"), _text(F.col("x.folded")).alias("folded_root")))


def document_leaves(docs: DataFrame, found_text: str = "text") -> DataFrame:
    """A leaf for each document: `leaf` hashes its recorded fields, `claimed` those with the text found now."""
    recorded = record_hash(*[F.col(c) for c in FIELDS])
    found = record_hash(*[F.col(found_text if c == "text" else c) for c in FIELDS])
    same = F.col(found_text).eqNullSafe(F.col("text"))
    return docs.select("doc_id", "source", recorded.alias("leaf"), F.when(same, recorded).otherwise(found).alias("claimed"))


def manifest_digest(docs: DataFrame, found_text: str = "text") -> DataFrame:
    """Per document its hashes, a digest of its proof, and whether the text found now still leads to the root."""
    proofs = merkle_proofs(document_leaves(docs, found_text))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
