"""Audits replicas of web archives with Merkle trees.

Every record of an archive file is hashed with its offset range.  Runs of
``fanout`` hashes are hashed again, up to one root per archive.  Two replicas
are compared from the roots down: only branches whose hashes differ are
opened, until the damaged records and their byte ranges are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import new_work_path

RECORDS_PER_ARCHIVE = 1_000


def warc_records(pages: DataFrame, records_per_archive: int = RECORDS_PER_ARCHIVE) -> DataFrame:
    """Pages as WARC response records: ``archive, page_id, record``.

    An archive holds the pages of one range of ids.  Null addresses and pages
    count as empty; pages without an id are spread over archives of their own.
    """
    nowhere = -1 - F.pmod(F.xxhash64("url", "html"), F.lit(records_per_archive))
    archive = F.coalesce(F.floor(F.col("page_id") / records_per_archive), nowhere).cast("long")
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
        F.length(body).cast("string"), F.lit("\r\n\r\n"))
    return pages.select(archive.alias("archive"), "page_id", F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"))


def catalogue(records: DataFrame) -> DataFrame:
    """Each record's place in its archive file and its hash: ``archive, ordinal, offset, length, digest``.

    Records follow each other in page order.  Only hashes and lengths are
    sorted, never the records themselves.
    """
    hashed = records.select(
        "archive", "page_id", F.length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    order = Window.partitionBy("archive").orderBy("page_id", "digest")
    before = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return hashed.select("archive", (F.row_number().over(order) - 1).cast("long").alias("ordinal"),
                         F.coalesce(before, F.lit(0)).alias("offset"), "length", "digest")


def hash_tree(entries: DataFrame, depth: int, fanout: int) -> list[DataFrame]:
    """Tree levels from the records up: ``archive, node, first_byte, end_byte, digest``; records also have ``content``."""
    span = F.concat_ws(":", "offset", "length", "digest")
    level = entries.select(
        "archive", F.col("ordinal").alias("node"), F.col("offset").alias("first_byte"),
        (F.col("offset") + F.col("length")).alias("end_byte"), F.sha2(span, 256).alias("digest"),
        F.col("digest").alias("content"))
    path = new_work_path(entries.sparkSession, "fixity-leaves")
    level.write.parquet(path)
    levels = [entries.sparkSession.read.schema(level.schema).parquet(path)]
    for _ in range(depth):
        children = F.array_sort(F.collect_list(F.struct("node", "first_byte", "end_byte", "digest")))
        joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["first_byte"], c["end_byte"], c["digest"])), "\n")
        levels.append(levels[-1].groupBy("archive", F.floor(F.col("node") / fanout).alias("node")).agg(
            F.min("first_byte").alias("first_byte"), F.max("end_byte").alias("end_byte"), F.sha2(joined, 256).alias("digest")))
    return levels


def audit_replicas(primary: DataFrame, replica: DataFrame, fanout: int = 32) -> DataFrame:
    """The records in which ``replica`` differs from ``primary``, with their byte ranges.

    Both are catalogues; (archive, ordinal) is unique and not null.  Returns ``archive, ordinal, state, first_byte,
    end_byte, replica_first_byte, replica_end_byte``; ``state`` is
    ``missing`` (from the replica), ``added`` (to it), ``moved`` (same bytes,
    other place) or ``damaged``.  Equal replicas, also empty ones, give no rows.
    """
    last = primary.select("ordinal").unionByName(replica.select("ordinal")).agg(F.max("ordinal")).first()[0] or 0
    depth = 0
    while last:
        last, depth = last // fanout, depth + 1
    ours, theirs = (hash_tree(r, depth, fanout) for r in (primary, replica))
    suspects = None
    for a, b in zip(reversed(ours), reversed(theirs), strict=True):
        if suspects is not None:
            branch = suspects.select("archive", F.col("node").alias("_branch"))
            a, b = (side.withColumn("_branch", F.floor(F.col("node") / fanout)).join(
                branch, ["archive", "_branch"], "left_semi").drop("_branch") for side in (a, b))
        theirs_named = b.select("archive", "node", *[F.col(c).alias(f"replica_{c}") for c in b.columns if c not in ("archive", "node")])
        suspects = a.join(theirs_named, ["archive", "node"], "full").where(
            ~F.col("digest").eqNullSafe(F.col("replica_digest")))
    state = (F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added")
             .when(F.col("content") == F.col("replica_content"), "moved").otherwise("damaged"))
    return suspects.select("archive", F.col("node").alias("ordinal"), state.alias("state"), "first_byte", "end_byte",
                           "replica_first_byte", "replica_end_byte")
