"""Near-duplicate embedding vectors: Euclidean p-stable hashing, then exact cosines.

Vectors are scaled to length one, where a cosine of 0.93 is a distance of 0.374.
Each of several tables projects them on random directions, shifts and quantises the
projections, and puts vectors with equal results into one bucket.  The more vectors
a label has, the more directions each table takes, so that unrelated vectors fill no
bucket further, and the more tables there are, so that a pair at the threshold
shares a bucket with probability above 0.9999, closer pairs more surely.  Exact
cosines decide within buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import flat, saved
from payscope.llm.components import connected_components

MIN_COSINE = 0.93
WIDTH, SEED = 3.0, 20
LEAST_PROJECTIONS, MISSED = 10, 1e-4
BUCKET_ROWS = 100  # unrelated vectors that may share a bucket
BLOCK_ROWS = 512


def _meets(distance: float) -> float:
    """Probability that one shifted and quantised projection of two vectors at a distance is equal."""
    width = WIDTH / distance
    return math.erf(width / math.sqrt(2)) - math.sqrt(2 / math.pi) / width * (1 - math.exp(-(width**2) / 2))


def tables_for(n: int) -> tuple[int, int]:
    """Projections in each table, and tables, for a label of ``n`` vectors."""
    near, far = _meets(math.sqrt(2 - 2 * MIN_COSINE)), _meets(math.sqrt(2))
    projections = max(LEAST_PROJECTIONS, math.ceil(math.log(max(n, 1) / BUCKET_ROWS) / -math.log(far)))
    return projections, math.ceil(math.log(MISSED) / math.log1p(-(near**projections)))


def bucket_codes(units: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """A 32-bit bucket code of every unit vector in each table."""
    random = np.random.default_rng([SEED, units.shape[1], projections])
    directions = random.standard_normal((units.shape[1], tables * projections))
    shifts = random.uniform(0, WIDTH, tables * projections)
    mix = random.integers(1, 1 << 62, projections, dtype=np.int64) | 1
    cells = np.floor((units @ directions + shifts) / WIDTH).astype(np.int64).reshape(-1, tables, projections)
    return ((cells * mix).sum(axis=2) >> 24).astype(np.int32)


def _units(vectors: list | np.ndarray) -> np.ndarray:
    found = np.array(vectors, np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["vector", "copies", "label", "size", "embedding"]
    for batch in batches:
        # Labels of similar size have equal tables.
        kinds = np.column_stack([batch["size"].to_numpy(), [tables_for(n) for n in batch["of_label"].to_pylist()]]) if batch.num_rows else np.zeros((0, 3), int)
        for kind in np.unique(kinds, axis=0):
            part = batch.filter(pa.array((kinds == kind).all(axis=1)))
            codes = bucket_codes(_units(part["embedding"].to_pylist()), *kind[1:].tolist())
            yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(list(codes), pa.list_(pa.int32()))], [*names, "codes"])


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of all pairs of blocks, which arrive one after the other; at most one waits for its last rows."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, rows]).combine_chunks() if waiting else rows
        starts = np.flatnonzero(np.diff(waiting["pair"].to_numpy(), prepend=waiting["pair"][0].as_py() + 1)) if len(waiting) else []
        if len(starts) > 1:
            yield from _links(waiting.slice(0, starts[-1]), starts)
            waiting = waiting.slice(starts[-1])
    if waiting:
        yield from _links(waiting, [0, len(waiting)])


def _links(rows: pa.Table, bounds: np.ndarray | list[int]) -> Iterator[pa.RecordBatch]:
    """New links within each pair of blocks, summed per vector.

    A pair of vectors that shares a bucket of an earlier table was counted
    there.  Besides its number of links a vector gets the smallest vector that
    the new links connect it with here, so that n rows return n at most.
    """
    vectors, copies, blocks, tables = (rows[c].to_numpy() for c in ("vector", "copies", "block", "table"))
    across = rows["a"].to_numpy() != rows["b"].to_numpy()
    (values, offsets), (codes, code_offsets) = (flat(rows[c]) for c in ("embedding", "codes"))
    found = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        units = _units(values[offsets[start] : offsets[end]].reshape(end - start, -1))
        left, right = np.nonzero(units @ units.T >= MIN_COSINE)
        kept = left < right
        left, right = left[kept] + start, right[kept] + start
        if len(left) and across[start]:
            kept = blocks[left] != blocks[right]
            left, right = left[kept], right[kept]
        if len(left):
            left, right = left - start, right - start
            earlier = codes[code_offsets[start] : code_offsets[end]].reshape(end - start, -1)[:, : tables[start]]
            new = ~(earlier[left] == earlier[right]).any(axis=1)
            left, right = left[new], right[new]
        if len(left):
            own, weight = vectors[start:end], copies[start:end]
            links = np.bincount(left, weight[right], end - start) + np.bincount(right, weight[left], end - start)
            root, before = own.copy(), None
            while before is None or (before != root).any():
                before = root.copy()
                np.minimum.at(root, left, before[right])
                np.minimum.at(root, right, before[left])
            linked = links > 0
            found.append((own[linked], links[linked].astype(np.int64), root[linked]))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found, strict=True)], ["vector", "links", "root"])


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Links and components of embedding vectors with equal labels.

    Takes ``vec_id, embedding, label``; two vectors link when their labels are
    equal and their cosine is 0.93 or more.  Returns ``vec_id, n_links,
    component_id, kept``.  Vectors that are null, empty or zero, hold null or
    non-finite components, have no label or no ``vec_id`` link with nothing.
    Vectors of different lengths never link.  Rows that repeat a ``vec_id`` with
    the same vector count as copies of each other.  Equal vectors are searched
    once; large buckets are compared block by block in many tasks.
    """
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = embeddings.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("content", F.when(F.col("usable"), F.xxhash64("embedding", F.lit(1))))
    vectors = (
        rows.where("usable")
        .groupBy("label", "content", "embedding")
        .agg(F.min("vec_id").alias("vector"), F.count("*").alias("copies"))
        .withColumn("size", F.size("embedding"))
    )
    vectors = saved(vectors.select("vector", "copies", "label", "size", "embedding"), "vectors")
    labels = saved(vectors.groupBy("label", "size").agg(F.count("*").alias("of_label")), "labels")
    coded = saved(vectors.join(labels, ["label", "size"]).mapInArrow(_with_codes, vectors.withColumn("codes", F.array(F.lit(0))).schema), "coded")
    buckets = coded.select("*", F.posexplode("codes").alias("table", "code"))
    key = ["label", "size", "table", "code"]
    crowded = saved(buckets.groupBy(key).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")), "buckets")
    block = F.pmod(F.xxhash64("vector"), F.col("blocks")).cast("int")
    paired = (
        buckets.join(crowded, key)
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"a": F.least("block", "with"), "b": F.greatest("block", "with")})
        .select(F.xxhash64(*key, "a", "b").alias("pair"), "table", "a", "b", "block", "vector", "copies", "embedding", "codes")
    )
    found = saved(paired.repartition("pair").sortWithinPartitions("pair").mapInArrow(_bucket_links, "vector long, links long, root long"), "found")
    components = connected_components(found.select("vector", "root")).withColumnRenamed("node", "vector")
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    named = saved(
        coded.select("vector", "copies", "label", F.xxhash64("embedding", F.lit(1)).alias("content"), "embedding")
        .join(links, "vector", "left")
        .join(components, "vector", "left")
        .select(
            "label", "content", "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vector").alias("component"),
        ),
        "named",
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(named, ["label", "content", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links and components of the embedding table."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
