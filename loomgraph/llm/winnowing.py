"""Winnowed document fingerprints, as SQL expressions only.

Every run of ``gram_words`` consecutive words has a rolling hash: the hashes of its words, each rotated
by its distance from the end, combined by exclusive or.  Every word is thus hashed once.  Of every ``window`` consecutive hashes
the smallest is chosen, the rightmost one on ties, and kept with its position.  Two texts that
share a passage of at least ``gram_words + window - 1`` words therefore share a fingerprint
entry, and the positions say where.  A word is a run of non-space characters; runs of more than
32 characters are cut there and ideographs stand alone, so text without spaces has words too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"\p{IsIdeographic}|[^\s\p{IsIdeographic}]{1,32}"
# One entry is one long: 33 bits of hash above 31 bits that fall as the position rises, so the
# smallest entry is the smallest hash and, among equal hashes, the rightmost.
POSITION_MASK = (1 << 31) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated only once per row."""
    return F.transform(F.array(value), body).getItem(0)


def rotated(value: Column, places: int) -> Column:
    """A long with its bits rotated to the left."""
    return value if not places % 64 else F.shiftleft(value, places % 64).bitwiseOR(
        F.shiftrightunsigned(value, 64 - places % 64))


def winnow(text: Column, gram_words: int = 4, window: int = 8) -> Column:
    """Fingerprint of a text: distinct entries in text order; ``window`` is a power of two.

    A text with fewer words than a gram is one gram; NULL and blank texts have no entries.
    Texts with fewer hashes than a window get the minimum of those they have.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    hashed = F.transform(words, lambda word: F.xxhash64(word))

    def entries(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - gram_words, F.lit(0)))
        gram = lambda i: reduce(Column.bitwiseXOR, (
            rotated(F.coalesce(F.get(h, i + j), F.lit(0)), gram_words - 1 - j) for j in range(gram_words)))
        return F.transform(starts, lambda i: gram(i).bitwiseAND(F.lit(~POSITION_MASK))
                           .bitwiseOR(F.lit(POSITION_MASK) - i))

    def widened(minima: Column, span: int) -> Column:
        """Minima of windows twice as long as ``span``."""
        return let(minima, lambda m: F.transform(m, lambda x, i: F.least(x, F.get(m, i + span))))

    minima, span = let(hashed, entries), 1
    while span < window:
        minima, span = widened(minima, span), span * 2
    whole = let(minima, lambda m: F.slice(m, F.lit(1), F.greatest(F.size(m) - window + 1, F.lit(1))))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\S"), F.array_distinct(whole)).otherwise(
        F.array().cast("array<bigint>"))


def hashes(entries: Column) -> Column:
    """The hashes of a fingerprint without their positions."""
    return F.array_distinct(F.transform(entries, lambda e: F.shiftright(e, 31)))


def as_text(entries: Column) -> Column:
    """A fingerprint as ``hash@position`` items in text order; positions count words from 0."""
    return F.array_join(F.transform(entries, lambda e: F.concat(
        F.lower(F.hex(F.shiftrightunsigned(e, 31))), F.lit("@"),
        (F.lit(POSITION_MASK) - e.bitwiseAND(F.lit(POSITION_MASK))).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two hash sets, from 0 to 1; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        both / (F.size(a) + F.size(b) - both))


def with_next(docs: DataFrame, groups: int) -> tuple[DataFrame, Window]:
    """Rows ``doc_id, text, next_text, guest`` in id order, and the window that orders them.

    The next row is found without one global sort: ids are cut at quantiles into ``groups``
    ranges, and the first document of each range also visits the range before it as a guest
    (the very first one visits the last range).  Drop guests at the end.  NULL ids come first;
    rows that repeat an id follow in the order of their texts' hashes.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    shares = [i / groups for i in range(1, groups)] or [0.5]
    first, cuts = docs.select(key.alias("key")).agg(
        F.min("key"), F.percentile_approx("key", shares, 10 * groups)).first()
    cuts = sorted({c for c in cuts or [] if c > first}) if groups > 1 else []
    bounds = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))))
    group = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) <= F.col("key"), at + step).otherwise(at)) if cuts else F.lit(0)
    place = lambda g, guest: F.struct(g.cast("int").alias("group"), F.lit(guest).alias("guest"))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
            .withColumn("group", group)
            .withColumn("at", F.explode(F.array_compact(F.array(
                place(F.col("group"), 0),
                F.when((F.col("group") > 0) & (F.get(bounds, F.col("group") - 1) == F.col("key")),
                       place(F.col("group") - 1, 1)),
                F.when(F.col("key") == F.lit(first), place(F.lit(len(cuts)), 2))))))
            .select("doc_id", "text", "key", "at.group", "at.guest"))
    order = Window.partitionBy("group").orderBy("guest", "key", F.xxhash64("text"))
    return rows.withColumn("next_text", F.lead("text").over(order)), order


def edited_fingerprints(docs: DataFrame, groups: int, gram_words: int = 4, window: int = 8
                        ) -> DataFrame:
    """Fingerprint each text and its edited version, and compare them.

    The edited version has the last half of the text replaced by as much of the start of the
    next document in id order (the first follows the last).  ``near_edited`` and ``near_next``
    are the likeness to the edited text's and to the next document's fingerprint.
    """
    rows, order = with_next(docs.select("doc_id", "text"), groups)
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left(F.coalesce("next_text", F.lit("")), half))
    marked = (rows.withColumn("edited", edited)
              .select("doc_id", "key", "group", "guest", F.xxhash64("text").alias("_h"),
                      n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                      winnow(F.col("text"), gram_words, window).alias("own"),
                      winnow(F.col("edited"), gram_words, window).alias("other")))
    following = Window.partitionBy("group").orderBy("guest", "key", "_h")
    own, other, after = hashes(F.col("own")), hashes(F.col("other")), hashes(F.col("after"))
    return (marked.withColumn("after", F.lead("own").over(following)).filter("guest = 0")
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("other")).alias("edited_fingerprint"),
                    likeness(own, other).alias("near_edited"), likeness(own, after).alias("near_next")))
