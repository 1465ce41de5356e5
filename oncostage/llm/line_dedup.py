"""Removal of runs of lines that occur again elsewhere in the corpus.

Every pair of neighbouring lines is compared, so a shared run of two or more lines is found
whole wherever it begins and whatever stands around it.  Of equal pairs the first one of the
corpus stays.  Blank lines do not count; they go with the line before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LAST = (1 << 63) - 1


def visible_lines(text: Column) -> Column:
    """The lines with something on them, each with the blank lines after it.  Blank lines at
    the top come first, as one element.  Joined by line ends the elements give ``text``."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def _pairs(documents: DataFrame) -> DataFrame:
    """``place, text_key, part, pair``: a digest of each line (numbered ``part``) and the next.
    SHA-256 tells any two different pairs apart."""
    lines = documents.select("place", "text_key", visible_lines(F.col("document.text")).alias("lines"))
    following = F.slice("lines", F.lit(2), F.greatest(F.size("lines") - 1, F.lit(0)))
    zipped = F.arrays_zip(F.col("lines").alias("line"), following.alias("next"))
    pairs = lines.where(F.size("lines") > 1).select("place", "text_key", F.posexplode(zipped).alias("part", "both"))
    line, after = (F.substring_index(F.col("both")[name], "\n", 1) for name in ("line", "next"))
    # Neither line holds a line end, so the joined text stands for one pair only.
    digest = F.unhex(F.sha2(F.concat(line, F.lit("\n"), after).cast("binary"), 256))
    return pairs.where(F.col("both.next").isNotNull() & line.rlike(r"\S")).select("place", "text_key", "part", digest.alias("pair"))


def remove_repeated_lines(documents: DataFrame, whole_from: float = 1.0) -> DataFrame:
    """``documents`` without the runs of two or more lines that stand earlier in the corpus;
    all rows and columns stay, and every line stays at least once.

    The first occurrence is the one in the document with the smallest ``doc_id`` (null comes
    last), and there the topmost.  Rows that repeat both id and text count as one document.
    A text that loses everything becomes empty; null stays null.  A text that would lose the
    share ``whole_from`` of its characters or more, but not all, is a near copy rather than a
    text with borrowed lines, and stays whole."""
    keyed = documents.select(
        F.struct("*").alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place"),
        F.xxhash64("text").alias("text_key"),
    )
    pairs = _pairs(keyed)
    here = F.struct("place", "text_key", "part")
    repeated = pairs.groupBy("pair").agg(F.min(here).alias("kept"), F.max(here).alias("last")).where("kept != last").drop("last")
    # In a row of equal lines a pair can share its first line with the pair that stays.
    shares_line = (F.col("kept.place") == F.col("place")) & (F.col("kept.text_key") == F.col("text_key")) & (F.col("kept.part") == F.col("part") - 1)
    lines = F.when(shares_line, F.array(F.col("part") + 1)).otherwise(F.array("part", F.col("part") + 1))
    removed = (
        pairs.join(repeated, "pair").where(here != F.col("kept"))
        .select("place", "text_key", F.explode(lines).alias("part"))
        .groupBy("place", "text_key").agg(F.collect_set("part").alias("removed"))
    )
    lines = F.when(F.col("removed").isNotNull(), visible_lines(F.col("document.text")))
    joined = keyed.join(removed, ["place", "text_key"], "left").withColumn("lines", lines)
    # A set difference of positions takes time in proportion to the lines, a search for each does not.
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    cut = F.array_join(F.transform(left, lambda part: F.get("lines", part)), "\n")
    joined = joined.withColumn("cut", F.when(F.col("removed").isNotNull(), F.regexp_replace(cut, r"^\s+$", "")))
    kept = F.length("cut")
    near_copy = (kept > 0) & (kept <= (1 - whole_from) * F.length("document.text"))
    text = F.when(F.col("removed").isNull() | near_copy, F.col("document.text")).otherwise(F.col("cut"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns))
