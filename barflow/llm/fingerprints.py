"""Fingerprints of documents that tell which sentences differ: invertible Bloom lookup sketches.

A text is cut where its content says so: after sentences and lines or, in
unbroken text, after certain runs of characters.  An edit thus changes only the
pieces around it.  In short texts one sentence can be most of the text, so two
short texts are compared by their words.

The pieces are hashed.  Each digest is added to one cell in each of four rows; a cell keeps
how many digests it got and their xor.  Subtracting two sketches cancels what
the texts share.  Peeling then takes digests from cells that hold a single
one, which frees further cells, until all differing digests are known.  If
too many differ for the sketch's size, larger sketches are tried.

Everything is a Spark SQL expression on arrays of digests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.ranking import rank_in_groups

#: The longest piece, where a text gives no place to cut.
PIECE_CHARS = 400
#: Texts up to this length also have word digests; in longer ones the first piece ends before the middle.
SHORT_CHARS = 2 * PIECE_CHARS
SENTENCES = (rf"(?s).{{0,{PIECE_CHARS - 2}}}?(?:\n|[.!?]\s|[\u3002\uff01\uff1f])"
             rf"|.{{0,{PIECE_CHARS - 4}}}?[02468bdfhjlnprtvxzBDFHJLNPRTVXZ]{{4}}|.{{1,{PIECE_CHARS}}}")
WORDS = r"\S{1,8}\s?|\s"
ROWS, ROW_CELLS = 4, 8
#: Rows looked at while peeling; each of the four comes up four times.
TURNS = 4 * ROWS
#: Digests that a part of 32 cells should hold on each retry; fewer means a larger sketch.
LOADS = (12, 3)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _check(digest: Column) -> Column:
    """The low 16 bits that mark a single digest; an xor of several hardly ever has them right."""
    return F.xxhash64(F.shiftrightunsigned(digest, 16)).bitwiseAND(0xFFFF)


def piece_digests(text: Column, pieces: str = SENTENCES) -> Column:
    """The distinct digests of a text's pieces, as longs; a null or empty text has none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pieces), F.lit(0))

    def digest(piece: Column) -> Column:
        high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(piece), 16), 16)
        return high.bitwiseOR(_check(high))

    return F.array_distinct(F.transform(pieces, digest))


def cell_marks() -> Column:
    """For each cell the three bits of a digest that name a place in its row (``mask``), and what they are there (``bits``)."""
    places = [(3 * row + 20, place) for row in range(ROWS) for place in range(ROW_CELLS)]
    return F.array(*[F.struct(F.lit(7 << shift).cast("long").alias("mask"), F.lit(place << shift).cast("long").alias("bits"))
                     for shift, place in places])


def _falls_in(digest: Column, mark: Column) -> Column:
    return digest.bitwiseAND(mark["mask"]) == mark["bits"]


def sketch(digests: Column) -> Column:
    """The sketch's cells, each with the count ``n`` and the xor ``x`` of its digests."""
    def cell(mark: Column) -> Column:
        return _with(F.filter(digests, lambda d: _falls_in(d, mark)), lambda held: F.struct(
            F.size(held).alias("n"), F.aggregate(held, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d)).alias("x")))
    return F.transform(cell_marks(), cell)


def subtract(left: Column, right: Column) -> Column:
    """Cells of what is in one of two sketches only; ``n`` is negative for the right one's digests."""
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["x"].bitwiseXOR(b["x"]).alias("x")))


def peel(cells: Column) -> Column:
    """The digests of a subtracted sketch, or null if it holds too many to tell them apart.

    Rows take turns.  A digest has one cell in each row, so all single digests
    of a row can be taken out at once.
    """
    def single(cell: Column) -> Column:
        return (F.abs(cell["n"]) == 1) & (cell["x"].bitwiseAND(0xFFFF) == _check(cell["x"]))

    def without(state: Column, found: Column) -> Column:
        def clear(cell: Column, mark: Column) -> Column:
            return F.aggregate(found, cell, lambda c, f: F.when(_falls_in(f["x"], mark), F.struct(
                (c["n"] - f["n"]).alias("n"), c["x"].bitwiseXOR(f["x"]).alias("x"))).otherwise(c))
        return F.when(F.size(found) == 0, state).otherwise(F.struct(
            F.zip_with(state["cells"], cell_marks(), clear).alias("cells"),
            F.concat(state["digests"], F.transform(found, lambda f: f["x"])).alias("digests")))

    def take_row(state: Column, turn: Column) -> Column:
        row = F.slice(state["cells"], F.pmod(turn, F.lit(ROWS)) * ROW_CELLS + 1, F.lit(ROW_CELLS))
        return _with(F.filter(row, single), lambda found: without(state, found))

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("digests"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(TURNS)), start, take_row, lambda end: F.when(
        F.forall(end["cells"], lambda c: (c["n"] == 0) & (c["x"] == 0)), end["digests"]))


def in_parts(digests: Column, parts: Column) -> Column:
    """Digests dealt to ``parts`` equal ranges of the numbers they can be.

    The lowest number of each range is sorted in with the digests, so a range is what stands between two of them.
    """
    def lowest(part: Column) -> Column:
        return F.shiftleft(F.ceil(part * (1 << 31) / parts).cast("long") - (1 << 30), 33)

    numbers = F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1)
    ordered = F.array_sort(F.concat(digests, F.transform(numbers, lowest)))

    def cut(ordered: Column) -> Column:
        ends = F.concat(F.transform(numbers, lambda part: F.array_position(ordered, lowest(part))), F.array((F.size(ordered) + 1).cast("long")))
        return _with(ends, lambda at: F.transform(numbers, lambda part: F.slice(
            ordered, (F.get(at, part.cast("int")) + 1).cast("int"),
            (F.get(at, part.cast("int") + 1) - F.get(at, part.cast("int")) - 1).cast("int"))))

    return _with(ordered, cut)


def _differing(left: Column, right: Column, loads: tuple[int, ...]) -> Column:
    """The digests that only one side has, from parts with ``loads[0]`` digests; parts that fail are split further."""
    def solve(parts: Column) -> Column:
        pairs = F.arrays_zip(in_parts(left, parts).alias("l"), in_parts(right, parts).alias("r"))

        def one(pair: Column) -> Column:
            l, r = pair["l"], pair["r"]
            directly = F.concat(F.array_except(l, r), F.array_except(r, l))
            return F.coalesce(peel(subtract(sketch(l), sketch(r))), _differing(l, r, loads[1:]) if loads[1:] else directly)

        return F.flatten(F.transform(pairs, one))

    return _with(F.ceil((F.size(left) + F.size(right)) / loads[0]).cast("int"), solve)


def differing_digests(left: Column, right: Column, left_sketch: Column, right_sketch: Column) -> Column:
    """The digests that only one of two texts has, from the smallest sketches that can tell.

    A larger sketch is a number of parts of 32 cells, each for one range of digests.  Only parts that
    hold too many differences are made larger again; what defeats every size is compared digest by digest.
    """
    return F.coalesce(peel(subtract(left_sketch, right_sketch)), _differing(left, right, LOADS))


def likeness(left: str, right: str) -> Column:
    """Shared pieces over all pieces of two versions, from 0 to 1; 1 for two empty texts.

    Pieces are words if both texts are short, else sentences.  ``left`` and
    ``right`` name columns made by ``version``.
    """
    short = F.col(f"{left}.words").isNotNull() & F.col(f"{right}.words").isNotNull()

    def chosen(side: str, part: str) -> Column:
        return F.when(short, F.col(f"{side}.words.{part}")).otherwise(F.col(f"{side}.{part}"))

    digests = [chosen(side, "digests") for side in (left, right)]
    total = F.size(digests[0]) + F.size(digests[1])
    differing = F.size(differing_digests(*digests, chosen(left, "cells"), chosen(right, "cells")))
    return F.when(total == 0, 1.0).otherwise(_with(differing, lambda d: (total - d) / (total + d)))


def version(text: Column) -> Column:
    """A text's sentence digests and their sketch and, for a short text, the same of its ``words``."""
    words = _with(piece_digests(text, WORDS), lambda d: F.struct(d.alias("digests"), sketch(d).alias("cells")))
    words = F.when(F.length(F.coalesce(text, F.lit(""))) <= SHORT_CHARS, words)
    return _with(piece_digests(text), lambda d: F.struct(d.alias("digests"), sketch(d).alias("cells"), words.alias("words")))


def fingerprint(cells: Column) -> Column:
    """A sketch of sentences as text: for each cell the count (4 hex digits at least) and the xor (16)."""
    return F.array_join(F.transform(cells, lambda c: F.concat(
        F.lpad(F.hex(c["n"]), 4, "0"), F.lpad(F.hex(c["x"]), 16, "0"))), "")


def with_next_document(docs: DataFrame, docs_per_block: int = 1_000) -> DataFrame:
    """Adds ``next_text``: the text of the document with the next smaller id; after the smallest, the largest.

    Ids are cut into blocks of equal width.  Each block also gets a copy of the
    first document of the next block, so no block needs another's rows.  Null
    texts count as empty; rows without an id are left out; equal ids follow
    each other.  Returns ``doc_id, text, next_text``.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows, low, high = docs.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * docs_per_block // max(rows, 1))
    block = F.floor(F.col("doc_id") / F.lit(width))
    blocks = docs.groupBy(block.alias("block")).agg(F.max("doc_id").alias("first_id"))
    numbered = rank_in_groups(blocks, [], [F.desc("block")], "place", "places")
    following = numbered.select((F.pmod(F.col("place") - 2, F.col("places")) + 1).alias("place"), "first_id")
    heads = numbered.select("block", "place").join(following, "place").select(F.col("block").alias("for_block"), "first_id")
    texts = docs.join(heads.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id").groupBy("doc_id").agg(F.max("text").alias("text"))
    extra = heads.join(texts, heads["first_id"] == texts["doc_id"]).select(F.col("for_block").alias("block"), "doc_id", "text", F.lit(1).alias("_extra"))
    together = docs.select(block.alias("block"), "doc_id", "text", F.lit(0).alias("_extra")).unionByName(extra)
    order = Window.partitionBy("block").orderBy("_extra", F.desc("doc_id"), F.desc("text"))
    return together.withColumn("next_text", F.lead("text").over(order)).where("_extra = 0").select("doc_id", "text", "next_text")


def half_replaced(text: Column, following: Column) -> Column:
    """``text`` with its last half (rounded down) replaced by as many first characters of ``following``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """
    rows = with_next_document(docs).withColumn("edited", half_replaced(F.col("text"), F.col("next_text")))
    rows = rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[version(F.col(c)).alias(f"_{c}") for c in ("text", "edited", "next_text")])
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("_text.cells")).alias("fingerprint"),
        fingerprint(F.col("_edited.cells")).alias("edited_fingerprint"),
        likeness("_text", "_edited").alias("near_edited"),
        likeness("_text", "_next_text").alias("near_next"))
