"""Link near-duplicate embeddings by cosine, with one small-world graph per shard.

Every shard's graph is searched for every vector. A beam is widened while it
comes back half full of links, and for all vectors of a task until a brute-force
audit finds enough links of the average vector, apart for vectors with few and
with many. Where wide beams still miss too many, all vectors are compared by
matrix products. Every link is verified in double precision.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import hnsw
from sluice.llm.components import components
from sluice.llm.store import stored

# Vectors per graph, and per block of queries that meets a graph in one task.
SHARD_VECTORS, QUERY_BLOCK = 100_000, 20_000
MIN_SHARDS = 4
BEAM, MAX_BEAM = 24, 768
AUDITED, MIN_RECALL = 256, 0.98
_STEP = 1024


def sent_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column, all of one length, as they are."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1 in double precision."""
    matrix = vectors.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build(key: tuple[pa.Scalar, ...], vectors: pa.Table) -> pa.Table:
    sent = sent_vectors(vectors["embedding"])
    graph, rows = hnsw.build(unit_vectors(sent))
    ids = vectors["vec_id"].combine_chunks().take(pa.array(rows))
    return pa.table({"size": pa.array([key[0].as_py()], key[0].type), "shard": pa.array([key[1].as_py()], key[1].type), "graph": [graph.to_bytes()],
                     "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                     "vectors": [sent[rows].tobytes()]})


def _links(graph: hnsw.Graph, exact: np.ndarray, queries: np.ndarray, width: int, cosine: float):
    """Query and node of every link that beams of at least ``width`` find."""
    found = []
    for at in range(0, len(queries), _STEP):
        rows, beam = np.arange(at, min(at + _STEP, len(queries))), width
        while len(rows):
            some = max(16, _STEP * BEAM // beam)
            crowded = []
            for part in (rows[i:i + some] for i in range(0, len(rows), some)):
                nodes, near = hnsw.search(graph, queries[part].astype(np.float32), beam)
                hits = near >= cosine - 1e-4
                full = (hits.sum(1) * 2 > beam) & (beam < len(exact))
                query, place = np.nonzero(hits & ~full[:, None])
                query, node = part[query], nodes[query, place]
                sure = np.einsum("nd,nd->n", queries[query], exact[node]) >= cosine
                found.append((query[sure], node[sure]))
                crowded.append(part[full])
            rows, beam = np.concatenate(crowded), beam * 2
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def _compared(exact: np.ndarray, queries: np.ndarray, cosine: float):
    """Query and node of every link, by comparing each query with each node."""
    found = [np.nonzero(queries[at:at + AUDITED] @ exact.T >= cosine) for at in range(0, len(queries), AUDITED)]
    return tuple(np.concatenate([part[i] + (0 if i else at * AUDITED) for at, part in enumerate(found)]) for i in (0, 1))


def _recall(links: tuple[np.ndarray, np.ndarray], exact: np.ndarray, queries: np.ndarray, own: np.ndarray, cosine: float) -> float:
    """The share of its links that the average vector with links has in ``links``.

    ``own`` is each query's own node, or -1; it is no link. Vectors found with
    few links, with many and with none are sampled apart. Those wrongly found
    with none count among those with few, and the lower of the two shares is
    the result, so that a large group cannot hide what small ones miss.
    """
    query, node = links
    count = np.bincount(query[own[query] != node], minlength=len(queries))
    few, many, none = (np.flatnonzero(x) for x in ((count > 0) & (count <= BEAM // 2), count > BEAM // 2, count == 0))

    def audit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        some = rows[np.linspace(0, len(rows) - 1, min(AUDITED, len(rows))).astype(int)]
        near = queries[some] @ exact.T >= cosine
        at = np.flatnonzero(own[some] >= 0)
        near[at, own[some][at]] = False
        return count[some], near.sum(1)

    shares = []
    for rows, missed in ((few, none), (many, none[:0])):
        got, real = audit(rows)
        lost = len(missed) * (audit(missed)[1] > 0).mean() if len(missed) else 0.0
        if len(rows) + lost:
            shares.append(len(rows) * (got / np.maximum(real, 1)).mean() / (len(rows) + lost) if len(rows) else 0.0)
    return min(shares, default=1.0)


def _smallest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0 .. size - 1``, the smallest node linked to each, directly or not."""
    label = np.arange(size)
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            return label


def _search(graphs: pa.Table, vectors: pa.Table, cosine: float) -> pa.Table:
    """Links between a block of vectors and a shard: a count per vector, and a spanning set of pairs."""
    empty = vectors["vec_id"].combine_chunks()[:0]
    none = pa.table({"vec_id": empty, "other": empty, "links": pa.array([], pa.int64())})
    if not len(graphs) or not len(vectors):
        return none
    sent = sent_vectors(vectors["embedding"])
    # A graph is sent to every block of queries, so its vectors travel once and in their own precision.
    exact = unit_vectors(np.frombuffer(graphs["vectors"][0].as_buffer(), sent.dtype).reshape(-1, sent.shape[1]))
    graph = hnsw.Graph.from_bytes(graphs["graph"][0].as_py(), exact)
    queries, width = unit_vectors(sent), BEAM
    own = pc.index_in(vectors["vec_id"].combine_chunks(), graphs["ids"].combine_chunks().flatten()).fill_null(-1).to_numpy(zero_copy_only=False)
    links = _links(graph, exact, queries, width, cosine)
    while _recall(links, exact, queries, own, cosine) < MIN_RECALL:
        width *= 4
        if width > min(MAX_BEAM, len(exact)):
            links = _compared(exact, queries, cosine)
            break
        links = _links(graph, exact, queries, width, cosine)
    query, node = links
    # Number the vectors of both sides by id, so that equal ids are one node.
    ids = pa.chunked_array([vectors["vec_id"].combine_chunks(), graphs["ids"].combine_chunks().flatten()]).combine_chunks()
    coded = ids.dictionary_encode()
    codes = coded.indices.to_numpy()
    left, right = codes[query], codes[len(queries) + node]
    left, right = left[left != right], right[left != right]
    if not len(left):
        return none
    count = np.bincount(left, minlength=len(coded.dictionary))
    label = _smallest_linked(len(count), left, right)
    rows = np.flatnonzero((count > 0) | (label != np.arange(len(count))))
    return pa.table({"vec_id": coded.dictionary.take(pa.array(rows)), "other": coded.dictionary.take(pa.array(label[rows])),
                     "links": count[rows].astype(np.int64)})


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Find the vectors with a cosine of at least ``cosine``, and the groups they form.

    Returns ``vec_id, n_links, component_id, kept`` per input row: how many
    other vectors it links with directly, the smallest ``vec_id`` reachable by
    links, and whether that is its own. Vectors that are null, empty or zero or
    that hold null or non-finite components link with nothing, and vectors of
    different length never link. Rows repeated under one ``vec_id`` count as
    one vector, the smallest. Other columns are ignored.
    """
    usable = (F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    valid = stored(vectors.where(usable & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
                   .withColumn("size", F.size("embedding")), "vectors")
    rows = valid.count()
    shards, blocks = max(MIN_SHARDS, -(-rows // SHARD_VECTORS)), max(1, -(-rows // QUERY_BLOCK))
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    graphs = stored(valid.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
                    .groupBy("size", "shard").applyInArrow(
        _build, f"size int, shard int, graph binary, ids array<{id_type}>, vectors binary"), "graphs")
    met = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("size", "shard", "block")
    asked = (valid.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).groupBy("size", "shard", "block"))
    found = stored(met.cogroup(asked).applyInArrow(
        partial(_search, cosine=cosine), f"vec_id {id_type}, other {id_type}, links bigint"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    reached = components(found, "vec_id", "other").withColumnRenamed("node", "vec_id")
    return (vectors.select("vec_id").join(counts, "vec_id", "left").join(reached, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def near_duplicate_embeddings(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups over all embeddings, at a cosine of 0.95 or more."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
