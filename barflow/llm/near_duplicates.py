"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct word shingles.  Instead of computing
fresh minhashes for each of L tables, two small collections of band keys are
computed, and every pair of one key from each collection is the key of a
table: L tables cost about the square root of L band keys.  Documents that
share a table key are candidates; candidates are confirmed on their full sets.

Equal sets are one class from the start.  Within a table key, members are
first compared with one centre, the member that shares most keys with others:
in a family of copies that is the one nearest to their origin.  What stays
apart is then compared across the components found so far.  Pairs that cannot
be similar are left out of that, without losing a link: their sizes or their
distances from the common centre differ too much, or their parity bits do.  A
shingle flips one of a document's parity bits, so two documents differ in at
least as many shingles as bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components, stored
from barflow.llm.words import freed, hash_words, mix, text_blocks, window_hashes

MEMBERS_PER_TASK = 500
PARITY_BITS = 1024
#: Rows of the broadcast bit table, each with 64 bits: about 16 MB, however many documents there are.
BIT_ROWS = 1 << 20


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in order; texts shorter than a shingle are one, without words none."""
    for _, data, offsets in text_blocks(texts):
        words, _, _, firsts = hash_words(data, offsets, lower=True)
        for begin, end in zip(firsts[:-1], firsts[1:], strict=True):
            yield np.unique(window_hashes(words[begin:end], max(1, min(shingle_words, end - begin))))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def sketch_documents(docs: DataFrame, shingle_words: int, bands: int, rows: int, seed: int = 11) -> DataFrame:
    """``doc_id, n_shingles, set_key``, the ``parity`` bits and the two collections of band keys ``left`` and ``right``."""
    factors = np.random.default_rng(seed).integers(1, 2**63, (2 * bands * rows, 1), np.uint64) | np.uint64(1)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freed(batches):
            sizes, keys, parities, sides = [], [], [], ([], [])
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                keys.append(int(_signed(np.add.reduce(mix(shingles), keepdims=True))[0]))
                flips = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
                parities.append(np.packbits((flips & 1).astype(bool)).view(np.int64))
                lowest = np.full(len(factors), ~np.uint64(0))
                for at in range(0, len(shingles), 4096):
                    lowest = np.minimum(lowest, (shingles[at : at + 4096] * factors).min(1))
                band = _signed(mix(window_rows(lowest, rows))).reshape(2, bands)
                for side, own in zip(sides, band, strict=True):
                    side.append(own if len(shingles) else own[:0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(parities, pa.list_(pa.int64())),
                 *[pa.array(side, pa.list_(pa.int64())) for side in sides]],
                names=["doc_id", "n_shingles", "set_key", "parity", "left", "right"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, set_key long, parity array<long>, left array<long>, right array<long>")


def window_rows(lowest: np.ndarray, rows: int) -> np.ndarray:
    """One value from each ``rows`` minhashes."""
    total = np.zeros(len(lowest) // rows, np.uint64)
    for part in lowest.reshape(-1, rows).T:
        total = mix(total + part)
    return total


def likely_members(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is among ``ids``, and some others: a hashed bit table of fixed size decides.

    It spares the texts of all other documents a shuffle.
    """
    def hashed(column: str) -> list:
        value = F.xxhash64(column)
        return [F.pmod(value, F.lit(BIT_ROWS)).alias("_row"), F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(value, 32), F.lit(64)).cast("int")).alias("_bit")]

    table = ids.select(*hashed("doc_id")).groupBy("_row").agg(F.bit_or("_bit").alias("_bits"))
    rows = docs.select("*", *hashed("doc_id")).join(F.broadcast(table), "_row")
    return rows.where(F.col("_bit").bitwiseAND(F.col("_bits")) != 0).select(*docs.columns)


def confirm(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Each pair's ``distance`` (1 - shared share of the union of the full sets) and whether it is ``linked``.

    Pairs are grouped by ``a``, about ``MEMBERS_PER_TASK`` to a group, and
    each group gets the text of ``a`` once.  The groups are stored first: with
    their size known, few of them are sent to the texts and not the other way.
    """
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = likely_members(docs.select(F.col("doc_id").cast("long"), "text"), named)
    sizes = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_TASK).alias("_parts"))
    dealt = pairs.join(sizes, "a").select("a", F.pmod(F.xxhash64("b"), F.col("_parts")).alias("part"), "b")
    dealt = stored(dealt, "dealt-pairs")
    members = dealt.join(texts, dealt["b"] == texts["doc_id"]).select("a", "part", "b", "text")
    centres = dealt.select("a", "part").distinct()
    centres = centres.join(texts, centres["a"] == texts["doc_id"]).select("a", "part", "text").toDF("a", "part", "text")

    def compare(centre: pa.Table, group: pa.Table) -> pa.Table:
        distances, linked = [], []
        if centre.num_rows and group.num_rows:
            own = next(shingle_sets(centre["text"].combine_chunks(), shingle_words))
            others = shingle_sets(group["text"].combine_chunks(), shingle_words)
            for shingles in others:
                shared = len(np.intersect1d(own, shingles, assume_unique=True))
                union = len(own) + len(shingles) - shared
                distances.append(1 - shared / union)
                linked.append(100 * shared >= percent * union)
        rows = group.slice(0, len(linked))
        return pa.table([rows["a"], rows["b"], pa.array(distances, pa.float64()), pa.array(linked, pa.bool_())],
                        names=["a", "b", "distance", "linked"])

    return centres.groupBy("a", "part").cogroup(members.groupBy("a", "part")).applyInArrow(
        compare, "a long, b long, distance double, linked boolean")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = 7,
                          rows: int = 3) -> DataFrame:
    """The group of near-duplicates of every document.

    Two documents are linked if their shingle sets share at least ``percent``
    of their union.  Returns per row ``doc_id, n_shingles, component_id,
    kept``: the smallest id that links lead to, and whether it is the row's
    own.  Texts without words (also null ones) have no shingles and are linked
    with nothing.  With the default bands, a pair exactly at a similarity of
    0.85 is found with a chance of 99.5 percent, and more similar ones sooner.
    Equal texts are linked however many there are; rows that share an id are
    one document to their links, and a row without an id has no component and
    is kept.
    """
    known = stored(sketch_documents(docs, shingle_words, bands, rows), "shingle-sketches")
    linkable = known.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = linkable.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("class_id"))
    classed = stored(known.join(classes, ["n_shingles", "set_key"], "left"), "shingle-classes")

    # A table key can only be shared if both its band keys are, so the others are never combined.
    single = classed.where("doc_id = class_id").select("doc_id", F.posexplode(F.concat("left", "right")).alias("i", "band"))
    common = single.groupBy("i", "band").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    single = stored(single.join(common, ["i", "band"], "left_semi").distinct(), "shared-bands")
    right = single.where(F.col("i") >= bands).select("doc_id", F.col("i").alias("j"), F.col("band").alias("r"))
    keys = single.where(F.col("i") < bands).join(right, "doc_id")
    keys = keys.select(F.xxhash64("i", "band", "j", "r").alias("key"), "doc_id")
    crowds = keys.groupBy("key").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    shared = stored(keys.join(crowds, "key"), "shared-keys")
    fame = shared.groupBy("doc_id").agg(F.sum("crowd").alias("fame"))
    centres = shared.join(fame, "doc_id").groupBy("key").agg(
        F.max_by("doc_id", F.struct("fame", -F.col("doc_id"))).alias("centre"))
    shared = stored(shared.drop("crowd").join(centres, "key"), "shared-keys")

    tried = shared.where("doc_id <> centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    tried = stored(confirm(stored(tried, "pairs"), docs, shingle_words, percent), "links")
    links = tried.where("linked").select("a", "b")
    labels = connected_components(links)

    named = shared.join(labels, shared["doc_id"] == labels["node"], "left").select(
        "key", "doc_id", "centre", F.coalesce("component", "doc_id").alias("component"))
    divided = named.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
    placed = named.join(divided.select("key"), "key").join(
        tried.select(F.col("a").alias("centre"), F.col("b").alias("doc_id"), "distance"), ["centre", "doc_id"], "left")
    parities = classed.where("doc_id = class_id").select("doc_id", "n_shingles", "parity")
    apart = stored(placed.na.fill(0.0, ["distance"]).join(parities, "doc_id").drop("centre"), "divided-keys")
    other = apart.toDF(*[c if c == "key" else f"{c}_2" for c in apart.columns])
    size, size_2 = F.col("n_shingles"), F.col("n_shingles_2")
    differing = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_2")[i])) for i in range(PARITY_BITS // 64))
    possible = (
        (F.col("doc_id") < F.col("doc_id_2")) & (F.col("component") != F.col("component_2"))
        & (100 * F.least(size, size_2) >= percent * F.greatest(size, size_2))
        & (F.abs(F.col("distance") - F.col("distance_2")) <= 1.000001 - percent / 100)
        & ((100 + percent) * differing <= (100 - percent) * (size + size_2)))
    across = apart.join(other, (apart["key"] == other["key"]) & possible).select(
        F.col("doc_id").alias("a"), F.col("doc_id_2").alias("b")).distinct()
    more = stored(confirm(stored(across, "pairs"), docs, shingle_words, percent), "links")
    labels = connected_components(links.unionByName(more.where("linked").select("a", "b")))

    component = F.coalesce("component", "class_id", "doc_id")
    return classed.join(labels, classed["class_id"] == labels["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"))
