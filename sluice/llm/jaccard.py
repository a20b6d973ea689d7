"""Exact similarity classes of documents by the Jaccard index of their word shingles.

A grouped prefix join. Every document's shingles are put in one global order,
frequent ones last. Two sets as similar as asked share a shingle among the
first few of that order, the prefix, so only documents with a common prefix
shingle are compared. Documents with the same prefix and size form a group and
are matched as one; groups are then expanded to their distinct members, which
are verified on their full sets.

Documents that share a passage share all its shingles. They are compared only at
the first of them: a pair whose prefixes also agree in the shared shingle just
before is found there, and a shingle that always follows the same one is left out.
What stands before the first common shingle is not shared, so the places of that
shingle in both sets bound what they can have in common.

A large family of near copies costs a few comparisons per member instead of one
per pair. First every member of a shingle's list is compared with the list's
smallest member. Then the pairs that are still in different components are compared.

Every set also has a sketch: one bit per slot, set if an odd number of its
shingles falls there. Two sets differ in at least as many shingles as their
sketches differ in bits, so most pairs of unlike documents need no full sets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.store import discard, stored
from sluice.llm.words import NON_SPACE, mix, shingle_sets, text_pieces

# So many of the most frequent shingles are ordered by their counts; their broadcast
# table stays below 16 MB.
FREQUENT_SHINGLES = 1_000_000
# Bits of the filters that pick documents and shingles: 32 MB at any corpus size.
FILTER_BITS = 1 << 28
# Parts of a filter that are compressed together, 4 KB each.
_PACKED_PARTS = 512
# The shortest sketch, in words of 64 bits. Longer ones have at least a bit for every two shingles.
_SKETCH_WORDS = 4
# Repeats within one batch of rows that make a shingle worth counting.
_LOCAL_REPEATS = 3


def _count_repeats(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, seen = [], set()
        for piece in text_pieces(batch.column(0)):
            for found in shingle_sets(piece, NON_SPACE, size):
                mark = (len(found), int(found.sum()) if len(found) else 0)
                if mark not in seen:
                    seen.add(mark)
                    sets.append(found)
        if not sets:
            continue
        found = np.concatenate(sets)
        del sets
        found.sort()
        # Most shingles are rare, so only places that end a run of enough equal ones are kept.
        back = _LOCAL_REPEATS - 1
        tokens, counts = np.unique(found[back:][found[back:] == found[:len(found) - back]], return_counts=True)
        yield pa.record_batch({"token": tokens.view(np.int64), "seen": counts.astype(np.int64) + back})


def frequent_shingles(documents: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all texts, ascending by hash, and their counts.

    Repeats are counted per batch of rows, and counts below a few per batch are
    left out. The counts only decide which shingles a prefix prefers, so they
    change the cost of the join and never its result.
    """
    counts = stored(documents.select("text").mapInArrow(
        partial(_count_repeats, size=size), "token bigint, seen bigint")
        .groupBy("token").agg(F.sum("seen").alias("seen")), "shingle-counts")
    # The smallest count that few enough shingles reach, to within a twentieth.
    steps = counts.groupBy(F.floor(F.log("seen") * 20).alias("step")).count().orderBy(F.desc("step")).collect()
    fits = [step for step, total in zip([row["step"] for row in steps], np.cumsum([row["count"] for row in steps]))
            if total <= FREQUENT_SHINGLES]
    rows = counts.where(F.floor(F.log("seen") * 20) >= (fits[-1] if fits else float("inf"))).toPandas()
    discard(counts)
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows["seen"].to_numpy(np.int64)[order]


def _prefix(found: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The first shingles of a set in the global order: rare before frequent, then by hash."""
    length = len(found) - -(-percent * len(found) // 100) + 1
    tokens, counts = frequent
    if len(tokens):
        at = np.minimum(np.searchsorted(tokens, found), len(tokens) - 1)
        weight = np.where(tokens[at] == found, counts[at], 0)
        if weight.any():
            return found[np.lexsort((found, weight))[:length]]
    return found[:length]


def _sketch(found: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles per slot, in words of 64 bits."""
    slots = 64 * max(_SKETCH_WORDS, 1 << (len(found) // 128).bit_length())
    counts = np.bincount((found % np.uint64(slots)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], size: int, percent: int,
                frequent) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_pieces(batch.column(1)):
            counts, marks, prefix_marks, prefixes, sketches = [], [], [], [], []
            for found in shingle_sets(piece, NON_SPACE, size):
                prefix = _prefix(found, frequent.value, percent) if len(found) else found
                counts.append(len(found))
                marks.append(mix(found).sum())
                prefix_marks.append(mix(~prefix).sum())
                prefixes.append(prefix)
                sketches.append(_sketch(found))
            ends = np.cumsum([0] + [len(x) for x in prefixes]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(piece.row, len(counts)),
                "n": np.array(counts, dtype=np.int64),
                "mark": np.array(marks, dtype=np.uint64).view(np.int64),
                "prefix_mark": np.array(prefix_marks, dtype=np.uint64).view(np.int64),
                "sketch": pa.ListArray.from_arrays(
                    np.cumsum([0] + [len(x) for x in sketches]).astype(np.int32), np.concatenate(sketches)),
                "prefix": pa.ListArray.from_arrays(ends, np.concatenate(prefixes).view(np.int64))})


def _slot(column: str):
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)).alias("slot")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of a filter in few rows: their numbers and their compressed bits."""
    for batch in batches:
        for at in range(0, batch.num_rows, _PACKED_PARTS):
            some, packer = batch.slice(at, _PACKED_PARTS), zlib.compressobj(level=1)
            bits = b"".join([packer.compress(x.as_buffer()) for x in some.column(1)] + [packer.flush()])
            yield pa.record_batch({"parts": pa.array([some.column(0).to_pylist()], pa.list_(pa.int64())),
                                   "bits": pa.array([bits], pa.binary())})


def _filter_of(slots: DataFrame) -> Broadcast:
    """A filter of fixed size for all tasks, with the bit of every ``slot`` set.

    Values that share a bit with a wanted one pass too, so whatever is filtered
    must only cost time for values that no one asks for. The driver program holds
    it compressed only, so a filter with few bits set takes little there.
    """
    parts = (slots.groupBy(F.expr("bitmap_bucket_number(slot + 1)").alias("part"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot + 1))").alias("bits"))
             .mapInArrow(_packed, "parts array<bigint>, bits binary").collect())
    return slots.sparkSession.sparkContext.broadcast([(np.array(row["parts"]) - 1, bytes(row["bits"])) for row in parts])


def _bits(found: Broadcast) -> np.ndarray:
    filled = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for parts, packed in found.value:
        bits = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(len(parts), -1)
        filled.reshape(-1, bits.shape[1])[parts] = bits
    return filled


def _passes(wanted: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (wanted[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _prefix_shingles(batches: Iterator[pa.RecordBatch], leaders: Broadcast,
                     shared: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """One row per leader and shingle of its prefix, for the ``shared`` shingles or all.

    ``before`` is the leader's shingle just before, null for its first, and ``place``
    the number of all its shingles before, in the global order.
    """
    leaders, shared = _bits(leaders), None if shared is None else _bits(shared)
    for batch in batches:
        batch = batch.filter(pa.array(_passes(leaders, batch.column(2).to_numpy())))
        tokens, rows = batch.column(1).flatten(), pc.list_parent_indices(batch.column(1))
        places = np.arange(len(tokens)) - np.searchsorted(rows.to_numpy(), rows.to_numpy())
        if shared is not None:
            keep = _passes(shared, tokens.to_numpy() & (FILTER_BITS - 1))
            tokens, rows, places = tokens.filter(pa.array(keep)), rows.filter(pa.array(keep)), places[keep]
        owner = rows.to_numpy()
        first = np.ones(len(owner), dtype=bool)
        first[1:] = owner[1:] != owner[:-1]
        yield pa.record_batch({"leader": batch.column(0).take(rows), "token": tokens,
                               "before": pa.array(np.roll(tokens.to_numpy(), 1), mask=first), "place": places.astype(np.int32)})


def _sets(batches: Iterator[pa.RecordBatch], size: int, wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    wanted = _bits(wanted)
    for batch in batches:
        batch = batch.filter(pa.array(_passes(wanted, batch.column(2).to_numpy())))
        for piece in text_pieces(batch.column(1)):
            sets = list(shingle_sets(piece, NON_SPACE, size))
            ends = np.cumsum([0] + [len(x) for x in sets]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(piece.row, len(sets)),
                "shingles": pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))})


def _shingles_of(wanted: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of at least the documents whose ids are in ``wanted``; texts are not shuffled."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    asked = _filter_of(wanted.select(_slot("doc_id")))
    sets = stored(documents.select("doc_id", "text", _slot("doc_id")).mapInArrow(
        partial(_sets, size=size, wanted=asked), f"doc_id {id_type}, shingles array<bigint>"), "shingle-sets")
    asked.destroy()
    return sets


def _similar(shared, left_size, right_size, percent: int):
    """Whether ``shared`` elements reach ``percent`` % of the union of two sets."""
    return 100 * shared >= percent * (left_size + right_size - shared)


def _comparable(other: str, percent: int):
    """Whether a set and ``other`` can be similar if the shingle of this list is their first common one."""
    enough = f"{percent} * (n + {other}.n)"
    return F.expr(f"{100 + percent} * (n - place) >= {enough} and {100 + percent} * ({other}.n - {other}.place) >= {enough}")


def _differing(x: str, y: str) -> str:
    """SQL for the number of bits in which two sketches differ; a longer one is folded to the other's length."""
    def folded(a, b):
        return (f"if(size({a}) > size({b}), zip_with(slice({a}, 1, size({b})), slice({a}, size({b}) + 1, size({b})), "
                f"(p, q) -> p ^ q), {a})")
    return f"aggregate(zip_with({folded(x, y)}, {folded(y, x)}, (p, q) -> bit_count(p ^ q)), 0, (p, q) -> p + q)"


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs ``a, b`` whose sketches allow them to be similar."""
    return (pairs.distinct()
            .join(classes.select(F.col("node").alias("a"), "n", F.col("sketch").alias("x")), "a")
            .join(classes.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("y")), "b")
            .where(f"{100 - percent} * (n + m) >= {100 + percent} * {_differing('x', 'y')}").select("a", "b"))


def _verified(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough, as a written table."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    sets = _shingles_of(wanted, documents, size)
    links = stored(pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
                   .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
                   .where(_similar(F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y"), percent))
                   .select("a", "b"), "links")
    discard(sets)
    return links


def _open_lists(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The lists that still hold several components, with each member's, as a written table.

    ``main`` is the component of the list's smallest member. A list of two has no
    other pair than the one already compared.
    """
    reached = components(links, "a", "b")
    placed = (lists.join(reached, lists["node"] == reached["node"], "left")
              .select("token", "same_group", "before", "place", lists["node"], "n",
                      F.coalesce("component", lists["node"]).alias("component")))
    several = placed.groupBy("token", "same_group").agg(
        F.min_by("component", "node").alias("main"), F.min("component").alias("low"),
        F.max("component").alias("high"), F.count(F.lit(1)).alias("members")).where(
        "low != high and members > 2").select("token", "same_group", "main")
    return stored(placed.join(several, ["token", "same_group"]), "open-lists")


def similarity_classes(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Assign each document the smallest ``doc_id`` reachable through similar documents.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text's
    set holds its distinct shingles of ``size`` words, or its whole word
    sequence if it has fewer words. Two documents are linked when their sets'
    intersection is at least ``percent`` % of their union.

    Returns ``doc_id, n_shingles, component_id``, one row per input row. Texts
    that are null or have no words have an empty set and link with nothing.
    Repeated rows get equal results, an empty table gives no rows, and columns
    other than ``doc_id`` and ``text`` are ignored. A null ``doc_id`` gets its
    class, but never names one unless nothing else does.
    """
    documents = documents.select("doc_id", "text")
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    frequent = spark.sparkContext.broadcast(frequent_shingles(documents, size))
    signed = stored(documents.mapInArrow(
        partial(_signatures, size=size, percent=percent, frequent=frequent),
        f"doc_id {id_type}, n bigint, mark bigint, prefix_mark bigint, sketch array<bigint>, prefix array<bigint>"),
        "signatures")
    frequent.destroy()

    # Equal texts, then groups of texts with equal prefix and size.
    classes = stored(signed.where("n > 0").groupBy("n", "mark", "prefix_mark")
                     .agg(F.min("doc_id").alias("node"), F.min("sketch").alias("sketch")), "classes")
    groups = classes.groupBy("n", "prefix_mark").agg(
        F.min("node").alias("leader"), F.count(F.lit(1)).alias("members"))
    members = stored(classes.join(groups, ["n", "prefix_mark"]).select(
        "leader", "node", "n", "members", "prefix_mark"), "group-members")
    leaders = _filter_of(members.select(_slot("leader")))

    def prefix_shingles(shared):
        return signed.select("doc_id", "prefix", _slot("doc_id")).mapInArrow(
            partial(_prefix_shingles, leaders=leaders, shared=shared), f"leader {id_type}, token bigint, before bigint, place int")

    shared = _filter_of(prefix_shingles(None).groupBy("token").agg(F.count(F.lit(1)).alias("lists"))
                        .where("lists > 1").select(F.col("token").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot")))
    found = stored(prefix_shingles(shared), "shared-shingles")
    shared.destroy()
    leaders.destroy()
    compared = found.groupBy("token").agg(
        F.count(F.lit(1)).alias("lists"), F.count("before").alias("later"),
        F.min("before").alias("low"), F.max("before").alias("high")).where(
        "lists > 1 and (later < lists or low != high)").select("token")
    lists = found.join(compared, "token").join(members, "leader").select(
        "token", "before", "place", "node", "n", F.lit(False).alias("same_group"))
    inside = members.where("members > 1").select(
        F.col("prefix_mark").alias("token"), F.lit(None).cast("bigint").alias("before"),
        F.lit(0).alias("place"), "node", "n",
        F.lit(True).alias("same_group"))
    lists = stored(lists.union(inside), "lists")
    discard(found, members)

    heads = lists.groupBy("token", "same_group").agg(F.min(F.struct("node", "n", "place")).alias("head"))
    near_head = (lists.join(heads, ["token", "same_group"]).where(_comparable("head", percent))
                 .select(F.col("head.node").alias("a"), F.col("node").alias("b")).where("a != b"))
    near_head = stored(_promising(near_head, classes, percent), "head-pairs")
    links = _verified(near_head, documents, size, percent)
    discard(near_head)
    placed = _open_lists(lists, links)
    outside = placed.where("component != main").select(
        "token", "same_group", F.struct("component", "node", "n", "place", "before").alias("other"))
    across = (placed.join(outside, ["token", "same_group"])
              .where("component != other.component and (component = main or node < other.node)")
              .where("before is null or other.before is null or before != other.before")
              .where(_comparable("other", percent))
              .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")))
    across = stored(_promising(across, classes, percent), "cross-pairs")
    links = links.union(_verified(across, documents, size, percent))
    reached = stored(components(links, "a", "b"), "components")
    discard(lists, placed, across)

    named = classes.join(reached, "node", "left").select(
        "n", "mark", "prefix_mark", F.coalesce("component", "node").alias("component_id"))
    return signed.select("doc_id", "n", "mark", "prefix_mark").join(
        named, ["n", "mark", "prefix_mark"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_similarity_classes(spark, tables_dir: str) -> DataFrame:
    """Similarity classes of all documents: four-word shingles, Jaccard index of 0.85 or more."""
    return similarity_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4, percent=85)


def keep_one_of_each_class(spark, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each similarity class (five-word shingles, Jaccard index of 0.8 or more).

    The row with the smallest ``doc_id`` stays, one without an id only where no
    row of its class has one; of rows with the same id one stays. Rows without
    words all stay.
    """
    unclear = documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("doc_id is null or rows > 1")
    if unclear.isEmpty():
        rows = documents.withColumn("_row", F.col("doc_id"))
    else:
        # Only a written table keeps the numbers of its rows.
        rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    classes = similarity_classes(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    classes = stored(classes.join(rows.select("_row", "doc_id"), "_row"), "row-classes")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (classes.where("n_shingles > 0").groupBy("component_id").agg(first.alias("first")).select("first._row")
            .union(classes.where("n_shingles = 0").select("_row")))
    return rows.join(kept, "_row", "left_semi").select(*documents.columns)
