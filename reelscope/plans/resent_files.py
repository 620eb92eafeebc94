"""Landed files that bring the content of an earlier file again under another path.

Loading such a file counts its ratings twice and turns newer titles back to older ones. A file counts as sent
again when an earlier one holds at least a given share of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import cut_lineage
from reelscope.sources.landing import drop_date

# Lines that are equally common are told apart by one of this many hash values.
TIES = 4096


def file_contents(lines: DataFrame) -> DataFrame:
    """``file, line``: the distinct lines of each file below its header, without carriage return; blank lines are left out."""
    body = F.regexp_replace("line", r"\r\z", "")
    return lines.where("line_no > 1").select("file", body.alias("line")).where(F.col("line").rlike(r"\S")).distinct()


def _rare_lines(held: DataFrame, sizes: DataFrame) -> DataFrame:
    """The rarest lines of each content: so many that a content with enough of its lines must hold one of them.

    The limit is read from counts per rarity, so that no task sorts the lines of a file.
    """
    place = F.struct("contents", F.pmod(F.xxhash64("line"), F.lit(TIES)).alias("tie")).alias("place")
    placed = held.select("content", "line", "contents", place)
    so_far = F.sum("n").over(Window.partitionBy("content").orderBy("place"))
    limits = (placed.groupBy("content", "place").agg(F.count(F.lit(1)).alias("n")).withColumn("so_far", so_far)
              .join(sizes.select("content", "lines", "needed"), "content").where("so_far > lines - needed")
              .groupBy("content").agg(F.min("place").alias("limit")))
    return placed.join(limits, "content").where("place <= limit and contents > 1").select("content", "line")


def resent_landing_files(lines: DataFrame, min_share: float = 0.8) -> DataFrame:
    """``file, earlier_file, lines, shared, share``: files of which an earlier file holds at least ``min_share`` of the lines.

    Files are ordered by drop date, then by path. Files with equal content are compared once, as one content. Two
    contents meet only in the rarest lines of one of them, never in lines that many files hold, and their
    shared lines are then counted in full: no pair is missed. An empty table, or files without content, give no rows.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    all_lines = cut_lineage(file_contents(lines))
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "line")).alias(f"mark{seed}") for seed in (0, 1)]
    files = cut_lineage(all_lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), *marks)
                        .withColumn("place", F.struct(drop_date("file").alias("date"), "file")))
    same = ["lines", "mark0", "mark1"]
    # Least number of shared lines; the small term keeps rounding from asking for one too many.
    needed = F.greatest(F.ceil(F.col("lines") * min_share - 1e-6), F.lit(1))
    sizes = cut_lineage(files.groupBy(*same).agg(F.min("file").alias("content"), F.min("place").alias("first"), F.max("place").alias("last"))
                        .withColumn("needed", needed))
    members = files.join(sizes.select("content", *same), same).select("content", "file", "place", "lines")

    own = all_lines.withColumnRenamed("file", "content").join(sizes.select("content"), "content", "left_semi")
    held = cut_lineage(own.join(own.groupBy("line").agg(F.count(F.lit(1)).alias("contents")), "line"))
    a, b = (sizes.select(*(F.col(c).alias(f"{c}_{side}") for c in ("content", "lines", "needed", "first", "last"))) for side in "ab")
    met = (_rare_lines(held, sizes).withColumnRenamed("content", "content_a")
           .join(held.where("contents > 1").select("line", F.col("content").alias("content_b")), "line")
           .where("content_a != content_b").select("content_a", "content_b").distinct()
           .join(a, "content_a").join(b, "content_b").where("lines_b >= needed_a and first_b < last_a"))
    counted = (met.select("content_a", "content_b").join(held.select(F.col("content").alias("content_a"), "line"), "content_a")
               .join(held.select(F.col("content").alias("content_b"), "line"), ["content_b", "line"])
               .groupBy("content_a", "content_b").agg(F.count(F.lit(1)).alias("shared")))
    itself = sizes.where("first < last").select(F.col("content").alias("content_a"), F.col("content").alias("content_b"), F.col("lines").alias("shared"))

    later = members.select(F.col("content").alias("content_a"), "file", F.col("place").alias("_place"), "lines")
    earlier = members.select(F.col("content").alias("content_b"), F.col("file").alias("earlier_file"), F.col("place").alias("_earlier"))
    return (counted.unionByName(itself).join(later, "content_a").withColumn("share", F.col("shared") / F.col("lines"))
            .where(F.col("share") >= min_share).join(earlier, "content_b").where("_earlier < _place")
            .select("file", "earlier_file", "lines", "shared", "share"))


# Reference answer in DuckDB SQL over the table ``export_lines``: every file compared with every earlier one.
RESENT_LANDING_FILES_SQL = r"""
WITH c AS (SELECT DISTINCT file, regexp_replace(line, '\r$', '') AS line FROM export_lines
           WHERE line_no > 1 AND regexp_matches(line, '\S')),
f AS (SELECT file, regexp_extract(file, 'landing/([^/]+)/', 1) AS date, count(*) AS lines FROM c GROUP BY file),
p AS (SELECT a.file, b.file AS earlier_file, count(*) AS shared FROM c a JOIN c b ON a.line = b.line GROUP BY ALL)
SELECT p.file, p.earlier_file, a.lines, p.shared, p.shared / a.lines AS share
FROM p JOIN f a ON a.file = p.file JOIN f b ON b.file = p.earlier_file
WHERE (b.date, b.file) < (a.date, a.file) AND p.shared / a.lines >= 0.8
"""
