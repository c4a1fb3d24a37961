"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its runs of five words. Documents with equal sets form a class,
and one document stands for each class. 64 minwise values of every set are kept.

Several independent trees branch the classes: at each level a node's members go on to the
child named by one chosen minwise value, so that two sets stay together with a probability
equal to their similarity. A node of few members is a leaf, and all its pairs are compared
by their minwise values; pairs far below the threshold are dropped. A leaf gives a pair at
0.85 or more in one tree with probability 0.85 or, where common passages fill the first
node, 0.85 to the power of the levels needed; twenty trees together miss fewer than one in
ten million, even at three levels.

A large node that hardly shrinks when it branches is a crowd: many documents almost alike.
Branching on would only part its links, so it stops there. All members of a crowd are paired
with its most central one, which is sought in random blocks. Members that these links leave
outside the crowd's main component are then compared with every other member on the full
sets, so that work grows with the square of their number only where links are missing.

Every link is confirmed on the full sets. Pairs with a leaf's or crowd's most central member
come first; of the others only those that would join two components are left to confirm.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.llm.words import Sequences, WordHashes, mixed, signed, slices, utf8
from tidewater.operators.components import component_roots
from tidewater.operators.joins import fits_broadcast

_VALUES = 64
_ODD = np.array([random.Random(i).getrandbits(64) | 1 for i in range(_VALUES)], np.uint64)
_NO_ID = np.iinfo(np.int64).max


def shingles(text: bytes | None, words: WordHashes, length: int = 5) -> np.ndarray:
    """Hashes of the distinct runs of ``length`` words, A-Z lower-cased; of a shorter text the
    whole; none without words."""
    values = words.of((text or b"").lower().split())
    return np.unique(Sequences(values).grams(min(length, len(values)))) if len(values) else values


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in slices(batches, 4 << 20):
            sets = [shingles(t, words, length) for t in utf8(batch.column("text"))]
            sketch = np.zeros((len(sets), _VALUES), np.uint64)
            for row, s in enumerate(sets):
                if len(s):
                    sketch[row] = np.min([(s[i : i + 2048, None] * _ODD).min(0) for i in range(0, len(s), 2048)], 0)
            values = pa.array((sketch >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"), pa.array(map(len, sets), pa.int64()),
                    signed(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)),
                    signed(np.array([mixed(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * _VALUES, pa.int32()), values),
                ],
                ["doc", "n_shingles", "set1", "set2", "sketch"],
            )

    return stored(docs.mapInArrow(sign, "doc bigint, n_shingles bigint, set1 bigint, set2 bigint, sketch array<int>"), "signatures")


def _leaves(classes: DataFrame, trees: int, levels: int, most: int, dense: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Leaves (node, class) and crowds (node, class, size): nodes of over ``most`` members that
    keep a ``dense`` share of their parent's, or that are left after the last level."""
    orders = [random.Random(f"tree {t}").sample(range(_VALUES), levels) for t in range(trees)]
    firsts = F.array(*[F.xxhash64(F.lit(t), F.get("sketch", F.lit(order[0]))) for t, order in enumerate(orders)])
    rows = classes.select("class", F.posexplode(firsts).alias("tree", "node"))
    counts = stored(rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "nodes").toDF("_node", "size")
    here = stored(rows.join(counts, F.col("node") == F.col("_node")).drop("_node"), "branches")
    leaves = here.where(F.col("size") <= most).select("node", "class")
    here = here.where(F.col("size") > most).join(classes.select("class", "sketch"), "class")
    crowds = here.where("false").select("node", "class", "size")
    for level in range(1, levels):
        value = F.get("sketch", F.get(F.array(*[F.lit(order[level]) for order in orders]), "tree"))
        rows = stored(here.select("class", "tree", F.xxhash64("node", value).alias("node"), "sketch", F.col("size").alias("parent")), "branches")
        counts = stored(rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "nodes").toDF("_node", "size")
        here = stored(rows.join(counts, F.col("node") == F.col("_node")).drop("_node"), "branches")
        leaves = leaves.union(here.where(F.col("size") <= most).select("node", "class"))
        here = here.where(F.col("size") > most)
        crowds = crowds.union(here.where(F.col("size") >= dense * F.col("parent")).select("node", "class", "size"))
        here = here.where(F.col("size") < dense * F.col("parent"))
        if here.isEmpty():
            return leaves, crowds
    return leaves, crowds.union(here.select("node", "class", "size"))


def _pairs(leaves: DataFrame, crowds: DataFrame, classes: DataFrame, percent: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) worth confirming: those with a most central member, and the others."""
    lowest = _VALUES * (percent / 100 - 0.25)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for members, dealt in zip(batch.column("members"), batch.column("dealt").to_pylist()):
                ids, sizes = (members.values.field(c).to_numpy() for c in ("class", "n_shingles"))
                sketch = members.values.field("sketch").flatten().to_numpy().reshape(-1, _VALUES)
                alike = np.stack([(sketch == row).sum(1) for row in sketch])
                fits = (alike >= lowest) & (100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes))
                score = np.where(fits, alike, 0).sum(1)
                centre = int(np.lexsort((ids, -score))[0])
                if dealt is not None:
                    found.append(([dealt], ids[[centre]], [2], [1000 * score[centre] // len(ids)]))
                    continue
                a, b = np.nonzero(np.triu(fits, 1))
                kind = np.where((a == centre) | (b == centre), 0, 1)
                found.append((np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]), kind, np.zeros(len(a), np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], ["a", "b", "kind", "score"])

    block = F.pmod(F.xxhash64("class", "node"), F.ceil(F.col("size") / most))
    blocks = crowds.select(F.xxhash64("node", F.lit("block"), block), "class", F.col("node").alias("dealt"))
    members = (
        leaves.withColumn("dealt", F.lit(None).cast("bigint")).union(blocks).join(classes.select("class", "n_shingles", "sketch"), "class")
        .groupBy("node").agg(F.collect_list(F.struct("class", "n_shingles", "sketch")).alias("members"), F.max("dealt").alias("dealt"))
        .where(F.size("members") > 1)
    )
    found = stored(members.select("members", "dealt").mapInArrow(compare, "a bigint, b bigint, kind bigint, score bigint"), "pairs")
    centres = found.where("kind = 2").select(F.col("a").alias("node"), F.col("b").alias("centre"), "score")
    middle = stored(centres.groupBy("node").agg(F.max_by("centre", F.struct("score", "centre")).alias("middle")), "middles")
    across = crowds.join(middle, "node").where("class != middle").select(F.least("class", "middle").alias("a"), F.greatest("class", "middle").alias("b"))
    first = stored(found.where("kind = 0").select("a", "b").union(across).distinct(), "first-pairs")
    return first, found.where("kind = 1").select("a", "b").distinct().join(first, ["a", "b"], "left_anti")


def _texts(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """(doc, text) of the documents in ``needed``.

    Up to 64 MB of ids go to all tasks, so that texts nobody needs are not shuffled.
    """
    needed = stored(needed.distinct(), "needed-documents")
    ids = F.broadcast(needed) if fits_broadcast(needed, 64 << 20) else needed
    return stored(docs.join(ids, "doc", "left_semi").select("doc", "text"), "texts")


def _confirmed(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose full sets have 100 * intersection >= percent * union."""
    pairs = stored(pairs, "candidates")
    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last = WordHashes(), {"a": (None, None), "b": (None, None)}
        for batch in slices(batches, 4 << 20, "text_a"):
            keep = []
            for a, b, text_a, text_b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), utf8(batch.column("text_a")), utf8(batch.column("text_b"))):
                for side, doc, text in (("a", a, text_a), ("b", b, text_b)):
                    if last[side][0] != doc:
                        last[side] = (doc, shingles(text, words, length))
                x, y = last["a"][1], last["b"][1]
                both = np.sort(np.concatenate((x, y)))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))

    sided = lambda side: texts.toDF(side, f"text_{side}")
    return stored(pairs.join(sided("a"), "a").join(sided("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a bigint, b bigint"), "links")


def _crowd_links(crowds: DataFrame, roots: DataFrame, docs: DataFrame, length: int, percent: int, block: int = 256) -> DataFrame:
    """Links (a, b) within crowds that join two components of ``roots``.

    Members outside their crowd's largest component meet all its members, block by block.
    """
    placed = crowds.join(roots.toDF("class", "root"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    parts = placed.groupBy("node", "root").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("node").agg(F.max_by("root", F.struct("n", "root")).alias("main"), (F.sum("n") - F.max("n")).alias("outside")).where("outside > 0")
    members = stored(placed.join(main, "node"), "crowds")
    schema = "a bigint, b bigint"
    if members.isEmpty():
        return docs.sparkSession.createDataFrame([], schema)
    texts = _texts(docs, members.select(F.col("class").alias("doc"))).withColumnRenamed("doc", "class")
    blocks = lambda count: F.ceil(F.col(count) / block).cast("int")
    dealt = lambda count: F.pmod(F.xxhash64("class"), blocks(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    sides = members.join(texts, "class")
    left = sides.select("node", "class", "root", "text", dealt("size").alias("block"), every("outside").alias("other"))
    right = sides.where("root != main").select(
        F.col("node").alias("crowd"), F.col("class").alias("outsider"), F.col("root").alias("own_root"), F.col("text").alias("own_text"),
        dealt("outside").alias("own_other"), every("size").alias("own_block"),
    )

    def compare(all_members: pa.Table, outside: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 2]
        if all_members.num_rows and outside.num_rows:
            words = WordHashes()
            ids, root = (all_members[c].to_numpy() for c in ("class", "root"))
            sets = [shingles(t, words, length) for t in utf8(all_members["text"])]
            sizes = np.array([len(s) for s in sets])
            values = np.concatenate(sets)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
            for own, own_root, text in zip(outside["outsider"].to_pylist(), outside["own_root"].to_pylist(), utf8(outside["own_text"])):
                own_set = shingles(text, words, length)
                first = np.searchsorted(values, own_set)
                n = np.searchsorted(values, own_set, "right") - first
                holders = owner[np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)]
                common = np.bincount(holders, minlength=len(sets))
                linked = np.flatnonzero((100 * common >= percent * (sizes + len(own_set) - common)) & (root != own_root))
                # One link to each component joins all of it.
                linked = linked[np.unique(root[linked], return_index=True)[1]]
                found.append((np.full(len(linked), own), ids[linked]))
        return pa.table([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], ["a", "b"])

    met = left.groupBy("node", "block", "other").cogroup(right.groupBy("crowd", "own_block", "own_other"))
    return stored(met.applyInArrow(compare, schema), "crowd-links")


def near_duplicates(
    docs: DataFrame, percent: int = 85, length: int = 5, trees: int = 20, levels: int = 8, most: int = 48
) -> DataFrame:
    """Link documents whose sets of ``length``-word runs have a similarity of ``percent`` or more.

    trees: independent trees, which set the recall. levels: most branchings in a tree.
    most: members of a node up to which all pairs are compared.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (true for that document alone). NULL texts and texts without words have an empty
    set and no links. Rows that repeat a doc_id count as one document, and a row with a NULL
    doc_id is kept without a component.
    """
    source = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc"), "text")
    signatures = _signatures(source, length)
    sets = ["set1", "set2", "n_shingles"]
    linkable = signatures.where(F.col("n_shingles") > 0).where(F.col("doc") != _NO_ID)
    groups = stored(linkable.groupBy(*sets).agg(F.min("doc").alias("class")), "classes")
    classes = stored(
        linkable.join(groups.select("class", F.col("set1").alias("_set1")), (F.col("doc") == F.col("class")) & (F.col("set1") == F.col("_set1")))
        .select("class", "n_shingles", "sketch"),
        "class-sketches",
    )
    leaves, crowds = _leaves(classes, trees, levels, most)
    first, others = _pairs(leaves, crowds, classes, percent, most)
    roots = component_roots(_confirmed(first, source, length, percent))
    if not crowds.isEmpty():
        roots = component_roots(roots.union(_crowd_links(crowds, roots, source, length, percent)))
    ends = lambda side: roots.toDF(side, f"root_{side}")
    apart = others.join(ends("a"), "a", "left").join(ends("b"), "b", "left").where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    more = _confirmed(apart.select("a", "b"), source, length, percent)
    roots = stored(component_roots(roots.union(more)), "components")

    component = F.coalesce("component", "class", "doc")
    placed = (
        signatures.select("doc", *sets)
        .join(groups.toDF(*[f"_{c}" for c in sets], "class"), [F.col(c) == F.col(f"_{c}") for c in sets], "left")
        .withColumn("class", F.when(F.col("doc") != _NO_ID, F.col("class")))
        .join(roots, F.col("class") == F.col("node"), "left")
    )
    kind = docs.schema["doc_id"].dataType
    return placed.select(
        F.nullif("doc", F.lit(_NO_ID)).cast(kind).alias("doc_id"),
        "n_shingles",
        F.nullif(component, F.lit(_NO_ID)).cast(kind).alias("component_id"),
        (F.col("doc") == component).alias("kept"),
    )
