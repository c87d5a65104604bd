"""Merkle-tree fingerprints of documents: equal roots mean equal texts, unequal branches show edits.

A text is cut into sections at blank lines, paragraphs at line breaks and clauses at the space
after a punctuation mark. Long clauses, such as speech without punctuation or scripts without
spaces, are cut further at places that their content decides, so that an edit moves no cut
elsewhere. Each piece is a leaf, which hashes its text; paragraphs, sections and the document hash the
hashes below them. Leaves keep the white space between them, so equal roots mean equal texts. A
fingerprint is the whole tree as text, with the first 8 digits of every hash but the root's::

    root/section[paragraph(leaf.chars,leaf.chars);paragraph(...)]section[...]

so two documents can be compared branch by branch without their texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.llm.common import read_table, staged

#: Bytes of text in one part of the id order, about, and parts at most.
PART_BYTES, MOST_PARTS = 16 << 20, 100_000
#: Clauses of more characters are cut after about one of CUT_WORDS words.
LONG_CLAUSE, CUT_WORDS = 64, 8
#: Pieces that are still longer, as without spaces, are cut after about one of CUT_CHARS characters.
LONG_PIECE, CUT_CHARS = 128, 32
#: Pieces that content does not cut, such as one character repeated, are cut at this length.
LONGEST = 512


def _branch(below: Column, shown: Callable[[Column, Column], Column]) -> Column:
    """A branch ``hash, tree`` over an array of branches: ``shown`` writes its first digits and the trees below."""
    digest = F.md5(F.array_join(F.transform(below, lambda x: x["hash"]), ""))

    def named(hash_: Column) -> Column:
        return F.struct(hash_.alias("hash"), shown(F.substring(hash_, 1, 8), F.transform(below, lambda x: x["tree"])).alias("tree"))

    return F.transform(F.array(digest), named)[0]


def _cut(tokens: Column, one_of: int, context: int) -> Column:
    """Join tokens to pieces that end where a hash of the last ``context`` tokens has remainder 0; there are no line breaks inside."""

    def marked(known: Column) -> Column:
        def mark(token: Column, i: Column) -> Column:
            before = [F.get(known, i - k) for k in range(context - 1, 0, -1)]
            return F.when(F.pmod(F.xxhash64(*before, token), F.lit(one_of)) == 0, F.concat(token, F.lit("\n"))).otherwise(token)

        return F.array_join(F.transform(known, mark), "")

    # The outer array holds the tokens once, so that they are not split again for each token.
    return F.split(F.rtrim(F.transform(F.array(tokens), marked)[0], F.lit("\n")), "\n", -1)


def _pieces(clause: Column) -> Column:
    """The leaves of a clause: itself, or its pieces if it is long."""

    def by_length(piece: Column) -> Column:
        return F.when(F.char_length(piece) <= LONGEST, F.array(piece)).otherwise(F.split(piece, r"(?<=\G.{%d})" % LONGEST))

    def by_characters(piece: Column) -> Column:
        return F.when(F.char_length(piece) <= LONG_PIECE, F.array(piece)).otherwise(
            F.flatten(F.transform(_cut(F.split(piece, ""), CUT_CHARS, 3), by_length)))

    return F.when(F.char_length(clause) <= LONG_CLAUSE, F.array(clause)).otherwise(
        F.flatten(F.transform(_cut(F.split(clause, "(?<= )"), CUT_WORDS, 1), by_characters)))


def fingerprint(text: Column) -> Column:
    """The tree of a text; null counts as empty."""

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use`` of a value that is computed once, however often it occurs there."""
        return F.transform(F.array(value), use)[0]

    def leaf(piece: Column) -> Column:
        return once(F.md5(piece), lambda h: F.struct(h.alias("hash"), F.concat(F.substring(h, 1, 8), F.lit("."), F.char_length(piece).cast("string")).alias("tree")))

    def paragraph(line: Column) -> Column:
        leaves_ = F.transform(F.flatten(F.transform(F.split(line, "(?<=[.,;:!?] )", -1), _pieces)), leaf)
        return once(leaves_, lambda x: _branch(x, lambda h, trees: F.concat(h, F.lit("("), F.array_join(trees, ","), F.lit(")"))))

    def section(block: Column) -> Column:
        lines = F.transform(F.split(block, "\n", -1), paragraph)
        return once(lines, lambda x: _branch(x, lambda h, trees: F.concat(h, F.lit("["), F.array_join(trees, ";"), F.lit("]"))))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), section)
    return once(sections, lambda x: F.concat(
        F.substring(F.sha2(F.array_join(F.transform(x, lambda s: s["hash"]), ""), 256), 1, 32), F.lit("/"), F.array_join(F.transform(x, lambda s: s["tree"]), "")))


def root(tree: Column) -> Column:
    return F.substring_index(tree, "/", 1)


def leaves(tree: Column) -> Column:
    """Distinct leaves of a fingerprint, as ``hash.chars``."""
    return F.array_distinct(F.regexp_extract_all(tree, F.lit(r"[0-9a-f]{8}\.[0-9]+"), F.lit(0)))


def _chars(found: Column) -> Column:
    return F.aggregate(found, F.lit(0).cast("long"), lambda n, x: n + F.substring_index(x, ".", -1).cast("long"))


def likeness(a: Column, b: Column) -> Column:
    """Share of characters in leaves that both fingerprints hold: 1 for equal texts, 0 for no common leaf."""
    both = _chars(F.array_intersect(leaves(a), leaves(b)))
    total = _chars(leaves(a)) + _chars(leaves(b))
    return F.when(root(a) == root(b), 1.0).otherwise(F.coalesce(2.0 * both / F.nullif(total, F.lit(0)), F.lit(0.0)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions (from 0, over all sections) of paragraphs of ``a`` whose branch is not in ``b``."""
    def branches(tree: Column) -> Column:
        return F.regexp_extract_all(tree, F.lit(r"([0-9a-f]{8})\("), F.lit(1))

    at = F.transform(branches(a), lambda p, i: F.when(F.array_contains(branches(b), p), -1).otherwise(i))
    return F.filter(at, lambda i: i >= 0)


def _order_parts(rows: DataFrame) -> Column:
    """Number of the part of the descending id order that a row of ``id, hash, text`` belongs to.

    Parts are cut at quantiles of the id; rows without an id come last, cut by their hash.
    """
    size = rows.agg(F.sum(F.octet_length("text")), F.count(F.lit(1)), F.count("id")).first()
    parts = min(MOST_PARTS, 1 + (size[0] or 0) // PART_BYTES)
    nameless = 1 + parts * (size[1] - size[2]) // max(1, size[1])
    cuts = rows.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 10 * parts + 1000)).first()[0] if parts > 1 else None
    by_hash = parts + F.floor((F.shiftrightunsigned("hash", 1) / float(2**63)) * nameless).cast("int")
    if not cuts:
        return F.when(F.col("id").isNull(), by_hash).otherwise(F.lit(0))
    # Look among every step-th cut first, then among those up to the next.
    step, cuts = math.isqrt(len(cuts)) + 1, sorted(cuts)
    below = F.size(F.filter(F.array(*[F.lit(c) for c in cuts[step - 1 :: step]]), lambda c: c <= F.col("id"))) * step if len(cuts) >= step else F.lit(0)
    found = F.transform(F.array(below), lambda at: at + F.size(F.filter(F.slice(F.lit(cuts), at + 1, F.lit(step - 1)), lambda c: c <= F.col("id"))))[0]
    return F.when(F.col("id").isNull(), by_hash).otherwise(parts - 1 - found)


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each distinct document beside the next one by descending ``key``; after the last, the first.

    Returns ``id, copies, text, tree, next_text, next_tree``. Texts are shuffled once, into parts
    of the order, so that no task sorts all rows. The last document of a part is followed by the
    first of the next part. Null keys come last, ties go by a hash of the text.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    parts = rows.withColumn("part", _order_parts(rows)).repartition("part")
    first = F.struct(F.col("id").isNotNull(), "id", F.bitwise_not("hash"))
    heads = staged(parts.groupBy("part").agg(F.max_by("text", first).alias("head")), "first_documents")
    around = Window.orderBy("part")
    before = heads.select("part", F.coalesce(F.lag("part").over(around), F.max("part").over(Window.partitionBy())).alias("before"))
    heads = heads.join(before, "part").select(F.col("before").alias("part"), "head")
    order = Window.partitionBy("part").orderBy(F.col("id").desc_nulls_last(), "hash")
    ranked = (
        parts.groupBy("part", "id", "hash").agg(F.count(F.lit(1)).cast("int").alias("copies"), F.first("text").alias("text"))
        .withColumn("tree", fingerprint(F.col("text")))
        .withColumns({"next_text": F.lead("text").over(order), "next_tree": F.lead("tree").over(order)})
    )
    return ranked.join(heads, "part", "left").select(
        "id", "copies", "text", "tree", F.coalesce("next_text", "head").alias("next_text"),
        F.coalesce(F.col("next_tree"), fingerprint(F.col("head"))).alias("next_tree"))


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document and the same document with its second half overwritten.

    The last floor(n/2) characters are replaced by the first as many of the next document in
    descending ``key`` order. Returns ``key, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, one row per row of ``docs``. Null texts are
    empty, a null key comes last, rows of equal key go by a hash of their text, and equal rows
    stand once in the order and share their result.
    """
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    return (
        with_next(docs, key, text)
        .select("id", "copies", n.cast("long").alias("n_chars"), "tree", "next_tree",
                F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half)).alias("edited"))
        .select("id", "copies", "n_chars", "tree", "next_tree", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_tree"))
        .select(F.col("id").alias(key), "n_chars", "edited_sha256", F.col("tree").alias("fingerprint"), F.col("edited_tree").alias("edited_fingerprint"),
                likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"), likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
                F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .drop("copy")
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and how alike they are."""
    return compare_with_next(read_table(spark, base, "documents"))
