"""Nearest neighbours by largest inner product, found with multiprobe p-stable hashing.

Each table projects vectors on random directions and cuts the projections into
slots; the slot numbers are the bucket.  A query visits its own bucket and
then perturbed ones (a neighbouring slot in some directions), in the order of
their estimated chance to hold near vectors: the smaller the sum of squared
distances to the crossed slot borders, the sooner.  Candidates of all tables
are merged and ranked by their exact product on the original vectors.

Hashing works on distances, so every vector gets one more component that
brings it to the largest norm of its range (0 for queries); the nearest vectors
of a range are then those with the largest inner product.  A range spans a
factor of two, so a few long vectors do not press all others into one bucket.
Queries are brought to norm 1, which does not change their order.

A query that finds too few vectors visits all neighbouring buckets, and if
that is not enough, it is compared with every vector.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.components import stored
from barflow.llm.words import mix

QUERIES_AT_ONCE = 256
#: One vector in so many is looked at to find crowded buckets.
SAMPLED = 16
INDEX_SCHEMA = "table int, shard int, bucket long, vec_id long, vector array<double>"
QUERY_SCHEMA = "table int, shard int, buckets array<long>, query_id long, vector array<double>"


@dataclass(frozen=True)
class Tables:
    """Random hash tables for vectors of ``dimension`` components; ``largest_norms`` has each range's, in order.

    ``slot_width`` is in standard deviations of a unit vector's projection.
    """

    dimension: int
    largest_norms: tuple[float, ...]
    tables: int = 4
    directions: int = 8
    slot_width: float = 2.0
    probes: int = 400
    seed: int = 7

    def projections(self, vectors: np.ndarray, is_query: bool) -> np.ndarray:
        """Positions in slots, one row per table and vector; the whole part is the slot."""
        random = np.random.default_rng(self.seed)
        axes = random.normal(size=(self.tables, self.dimension + 1, self.directions))
        axes /= np.linalg.norm(axes, axis=1, keepdims=True)
        shifts = random.uniform(size=(self.tables, 1, self.directions))
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        if not is_query:
            ranges = np.searchsorted(self.largest_norms, lengths * (1 - 1e-9))
            lengths = np.array(self.largest_norms)[np.minimum(ranges, len(self.largest_norms) - 1)]
        scaled = vectors / lengths
        norms = np.minimum(1.0, (scaled**2).sum(1, keepdims=True))
        last = np.zeros_like(norms) if is_query else np.sqrt(1.0 - norms)
        return np.hstack([scaled, last]) @ axes * np.sqrt(self.dimension) / self.slot_width + shifts

    def codes(self, slots: np.ndarray) -> np.ndarray:
        """One 64-bit code per bucket."""
        odd = np.random.default_rng(self.seed + 1).integers(1, 2**62, self.directions) * 2 + 1
        with np.errstate(over="ignore"):
            return (slots.astype(np.int64) * odd).sum(-1)

    def probed(self, position: np.ndarray) -> np.ndarray:
        """For each vector of one table, the codes of the buckets to visit, most promising first."""
        moves = np.array(list(product((0, -1, 1), repeat=self.directions)))
        slot = np.floor(position)
        below, above = (position - slot) ** 2, (slot + 1 - position) ** 2
        cost = below @ (moves == -1).T + above @ (moves == 1).T
        best = np.argsort(cost, axis=1, kind="stable")[:, : self.probes]
        return self.codes(slot[:, None, :] + moves[best])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass(frozen=True)
class Shards:
    """Deals buckets over ``count`` shards; a crowded one takes several shards in a row.

    ``crowded`` has, for each table, the crowded buckets in order and how many shards each takes.
    """

    count: int
    crowded: dict[int, tuple[np.ndarray, np.ndarray]]

    def taken(self, table: int, buckets: np.ndarray) -> np.ndarray:
        """How many shards each bucket takes."""
        if table not in self.crowded:
            return np.ones(buckets.shape, np.int64)
        codes, sizes = self.crowded[table]
        place = np.minimum(np.searchsorted(codes, buckets), len(codes) - 1)
        return np.where(codes[place] == buckets, sizes[place], 1)

    def of_vectors(self, table: int, buckets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The one shard for each vector."""
        return (buckets % self.count + mix(ids.astype(np.uint64)).view(np.int64) % self.taken(table, buckets)) % self.count

    def holding(self, table: int, buckets: np.ndarray, shard: int) -> np.ndarray:
        """Whether ``shard`` has vectors of each bucket."""
        return (shard - buckets % self.count) % self.count < self.taken(table, buckets)


def _index_rows(tables: Tables, shards: Shards):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets = tables.codes(np.floor(tables.projections(_matrix(batch.column(1)), False)))
            for table, bucket in enumerate(buckets):
                shard = shards.of_vectors(table, bucket, batch.column(0).to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bucket), table, np.int32)), pa.array(shard.astype(np.int32)),
                     pa.array(bucket), *batch.columns], names=["table", "shard", "bucket", "vec_id", "vector"])
    return hashed


def _query_rows(tables: Tables, shards: Shards):
    def probing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, QUERIES_AT_ONCE):
                batch = whole.slice(at, QUERIES_AT_ONCE)
                positions = tables.projections(_matrix(batch.column(1)), True)
                for table, position in enumerate(positions):
                    probes = tables.probed(position)
                    for shard in range(shards.count):
                        mine = [row[held] for row, held in zip(probes, shards.holding(table, probes, shard), strict=True)]
                        used = [i for i, codes in enumerate(mine) if len(codes)]
                        if used:
                            chosen = batch.take(pa.array(used))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([table] * len(used), pa.int32()), pa.array([shard] * len(used), pa.int32()),
                                 pa.array([mine[i] for i in used], pa.list_(pa.int64())), *chosen.columns],
                                names=["table", "shard", "buckets", "query_id", "vector"])
    return probing


def _best_in_shard(k: int):
    """The ``k`` best visited vectors of one shard for each query, with all ties of the last."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        if not queries.num_rows or not index.num_rows:
            return schema.empty_table()
        index = index.sort_by("bucket")
        vectors, ids = _matrix(index["vector"]), index["vec_id"].to_numpy()
        codes, firsts = np.unique(index["bucket"].to_numpy(), return_index=True)
        ends = np.append(firsts[1:], len(ids))
        found = []
        for at in range(0, queries.num_rows, QUERIES_AT_ONCE):
            part = queries.slice(at, QUERIES_AT_ONCE)
            asked, own = _matrix(part["vector"]), part["query_id"].to_numpy()
            probes = part["buckets"].combine_chunks()
            visited, who = probes.flatten().to_numpy(), np.repeat(np.arange(len(own)), np.diff(probes.offsets.to_numpy()))
            place = np.minimum(np.searchsorted(codes, visited), len(codes) - 1)
            hit = codes[place] == visited
            order = np.argsort(place[hit], kind="stable")
            place, who = place[hit][order], who[hit][order]
            scores = np.full((len(own), len(ids)), -np.inf)
            for members in np.split(np.arange(len(place)), np.flatnonzero(np.diff(place)) + 1):
                if len(members):
                    rows = slice(firsts[place[members[0]]], ends[place[members[0]]])
                    scores[who[members], rows] = asked[who[members]] @ vectors[rows].T
            scores[own[:, None] == ids[None, :]] = -np.inf
            kth = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            margin = 1e-9 * np.maximum(1.0, np.abs(np.where(np.isfinite(kth), kth, 0.0)))
            q, v = np.nonzero((scores >= (kth - margin)[:, None]) & np.isfinite(scores))
            exact = (asked[q] * vectors[v]).sum(1)
            found.append(pa.table([own[q], ids[v], exact], schema=schema))
        return pa.concat_tables(found)
    return search


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, rows_per_shard: int = 20_000,
                       queries_per_block: int = 20_000, **table_options) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, among those in the visited buckets.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows for
    which ``is_query`` holds and do not find themselves.  Returns ``query_id,
    rank, vec_id, score``, best first, ties to the smaller id.  A query gets
    fewer than ``k`` only if there are no more vectors.  Vectors that
    are null, zero, not finite, or of another length than most take no part,
    nor do rows without an id.  Of equal vectors only the ``k + 1`` smallest
    ids are indexed: the others can never be among the ``k`` best.
    """
    vector = F.col("embedding").cast("array<double>")
    known = vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), vector.alias("vector"), is_query.alias("_asks"))
    known = known.where(usable(F.col("vector")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    ranges = known.groupBy(F.size("vector").alias("size"), F.floor(F.log2(norm)).alias("octave")).agg(
        F.max(norm).alias("largest"), F.count(F.lit(1)).alias("rows"), F.count_if("_asks").alias("asking")).collect()
    sizes = Counter()
    for r in ranges:
        sizes[r["size"]] += r["rows"]
    dimension, rows = max(sizes.items(), key=lambda item: (item[1], item[0]), default=(1, 0))
    ranges = [r for r in ranges if r["size"] == dimension]
    known = known.where(F.size("vector") == dimension)
    tables = Tables(dimension, tuple(sorted(r["largest"] for r in ranges if r["largest"])) or (1.0,), **table_options)
    shards = Shards(1 + rows // rows_per_shard, {})
    if shards.count > 1:
        sample = known.where(F.pmod(F.xxhash64("vec_id"), F.lit(SAMPLED)) == 0).select("vec_id", "vector")
        counts = sample.mapInArrow(_index_rows(tables, shards), INDEX_SCHEMA).groupBy("table", "bucket").count()
        crowded = counts.where(F.col("count") * SAMPLED > rows_per_shard).orderBy("table", "bucket").toPandas()
        shards = Shards(shards.count, {int(table): (
            own["bucket"].to_numpy(), np.minimum(shards.count, 1 + own["count"].to_numpy() * SAMPLED // rows_per_shard))
            for table, own in crowded.groupby("table")})

    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = known.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).select("vec_id", "vector")

    def search(queries: DataFrame, index: DataFrame, asking: int) -> DataFrame:
        blocks = 1 + asking // queries_per_block
        index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
        key = ["table", "shard", "block"]
        return queries.groupBy(*key).cogroup(index.groupBy(*key)).applyInArrow(
            _best_in_shard(k), "query_id long, vec_id long, score double")

    def visit(asking: DataFrame, count: int, tables: Tables) -> DataFrame:
        return search(asking.mapInArrow(_query_rows(tables, shards), QUERY_SCHEMA),
                      distinct.mapInArrow(_index_rows(tables, shards), INDEX_SCHEMA), count)

    def visit_all(asking: DataFrame, count: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards.count - 1))).alias("shard")
        shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards.count)).cast("int").alias("shard")
        one, bucket = F.lit(0).alias("table"), F.lit(0).cast("long")
        return search(asking.select(one, everywhere, F.array(bucket).alias("buckets"), F.col("vec_id").alias("query_id"), "vector"),
                      distinct.select(one, shard, bucket.alias("bucket"), "vec_id", "vector"), count)

    queries = known.where("_asks").select("vec_id", "vector")
    found = stored(visit(queries, sum(r["asking"] for r in ranges), tables), "neighbours")
    for wider in (lambda *asked: visit(*asked, replace(tables, probes=3**tables.directions)), visit_all):
        enough = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= min(k, rows - 1))
        short = queries.join(enough, queries["vec_id"] == enough["query_id"], "left_anti")
        count = short.count()
        if not count:
            break
        found = stored(found.unionByName(wider(short, count)), "neighbours")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
