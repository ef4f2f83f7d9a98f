"""Mixes document sources to target weights by weighted sampling without replacement.

Efraimidis-Spirakis sampling: every document draws an exponential key divided
by its quality weight, and a source takes its documents in key order until
their sizes fill its token budget.  Budgets beyond a source's size first take
complete epochs of it, and only the rest is sampled.

No source is sorted as a whole.  Keys are cut into slots of about
``DOCS_PER_SLOT`` documents, slot sizes are summed, and only the one slot in
which a budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.ranking import rank_in_groups
from barflow.session import new_work_path

DOCS_PER_SLOT = 2_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for texts whose words have the length of prose, 0.25 for others (symbol runs, joined-up junk)."""
    mean = F.try_divide(F.length(text), size)
    return F.when(mean.between(3.0, 12.0), 1.0).otherwise(0.25)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Adds each source's ``target``: its share of all words by weight, at most ``max_epochs`` times its size.

    Sources take ``weights`` in turn, by code point order of their name, null
    last.  What a capped source cannot take is shared again by weight, until
    no source is above its cap.
    """
    named = sizes.withColumn("_last", F.col("source").isNull().cast("int"))
    ranked = rank_in_groups(named, [], [F.col("_last").asc(), F.col("source").asc()], "_rank").drop("_last")
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("_weight", F.get(pattern, F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int")))
    cap = F.lit(float(max_epochs)) * F.col("source_size")
    per_weight, capped = 0.0, -1
    while True:
        is_capped = F.lit(per_weight) * F.col("_weight") >= cap if per_weight else F.lit(False)
        total, fixed, open_weight, now = ranked.agg(
            F.sum("source_size"), F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(is_capped, 0.0).otherwise(F.col("_weight"))), F.sum(is_capped.cast("long"))).first()
        if not total or now == capped or not open_weight:
            break
        per_weight, capped = (total - fixed) / open_weight, now
    target = F.least(cap, F.lit(per_weight) * F.col("_weight"))
    return ranked.withColumn("target", target).drop("_rank", "_weight")


def mix_sources(docs: DataFrame, size: Column, weight: Column, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """How many words the mix takes of each document.

    Returns per row ``doc_id, source, size, source_size, target, taken``.
    ``taken`` counts repeats: complete epochs of the source, plus the document
    once more if it is drawn.  The document in which a budget ends gives only
    the words still missing.  Keys depend on ``doc_id``, source and size alone,
    so reruns agree; equal rows share their key and are taken one after the
    other.  A null source is a source of its own; empty texts take nothing;
    an empty table gives an empty mix.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "mix-sizes")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size"), 11) + 0.5) / float(1 << 53)
    keyed = docs.select("doc_id", "source", size.alias("size"), weight.alias("_w")).withColumn(
        "_key", -F.log(uniform) / F.greatest(F.coalesce("_w", F.lit(1.0)), F.lit(1e-6)))
    keyed.drop("_w").write.parquet(path)
    keyed = spark.read.parquet(path)

    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    plan = source_targets(sources, weights, max_epochs)
    ratio = F.try_divide(F.col("target"), F.col("source_size"))
    plan = plan.withColumn("_epochs", F.coalesce(F.floor(ratio), F.lit(0)).cast("long"))
    plan = plan.withColumn("_budget", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))
    plan = plan.withColumn("_slots", F.ceil(F.col("_docs") / DOCS_PER_SLOT)).withColumnRenamed("source", "_source")
    rows = keyed.join(plan, keyed["source"].eqNullSafe(plan["_source"])).drop("_source")
    slot = F.floor((1.0 - F.exp(-F.col("_key"))) * F.col("_slots"))
    rows = rows.withColumn("_slot", F.least(slot, F.col("_slots") - 1))

    before = Window.partitionBy("source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy("source", "_slot", "_budget").agg(F.sum("size").alias("_in_slot"))
    slots = slots.withColumn("_before", F.coalesce(F.sum("_in_slot").over(before), F.lit(0)))
    last = slots.where((F.col("_before") < F.col("_budget")) & (F.col("_before") + F.col("_in_slot") >= F.col("_budget")))
    last = last.select(F.col("source").alias("_source"), F.col("_slot").alias("_last"), "_before")
    rows = rows.join(last, rows["source"].eqNullSafe(last["_source"]), "left").drop("_source")

    ends_here = F.col("_slot") == F.col("_last")
    whole = rows.where(F.coalesce(~ends_here, F.lit(True))).withColumn(
        "_drawn", F.when(F.col("_slot") < F.col("_last"), F.col("size")).otherwise(0))
    order = Window.partitionBy("source").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_budget") - F.col("_before") - F.coalesce(F.sum("size").over(order), F.lit(0))
    edge = rows.where(ends_here).withColumn("_drawn", F.greatest(F.lit(0), F.least("size", left)))
    taken = F.col("_epochs") * F.col("size") + F.col("_drawn")
    return whole.unionByName(edge).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: float = 3.0) -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it, with all its columns.

    The last copy of a document that is taken only in part keeps its first
    words, joined by single spaces.  ``doc_id`` must be unique; rows without
    one are left out.
    """
    size = word_count(F.col("text"))
    mix = mix_sources(docs, size, quality_weight(F.col("text"), size), weights, max_epochs)
    mix = mix.where(F.col("taken") > 0).select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    copies = F.sequence(F.lit(1), F.ceil(F.try_divide(F.col("_taken"), F.col("_size"))).cast("int"))
    rows = docs.join(mix, "doc_id").withColumn("_copy", F.explode(copies))
    left = (F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left), " ")
    text = F.when(left < F.col("_size"), start).otherwise(F.col("text"))
    return rows.withColumn("text", text).select(*docs.columns)
