"""Loading landing-area drops: typed loads, the incremental rating load and the catalogue merge.

The incremental load keeps a table of rating rows and one of quarantined lines, both partitioned by the path of the
landed file. A path is loaded once its partition of ratings is there. Spark moves a partition into place whole, and a
file's quarantined lines are written before its ratings. So a run stopped at any point leaves each file loaded or not
loaded, and the next run loads the rest. The work of a run is proportional to the new drops, not to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.session import cut_lineage
from reelscope.sources.landing import drop_date, file_name, load_rating_lines

LOADED_COLUMNS = ["file", "line_no", "userId", "movieId", "rating", "timestamp"]
LOADED_SCHEMA = "line_no long, userId long, movieId long, rating string, timestamp long, file string"


def write_by_file(rows: DataFrame, path: str) -> None:
    """Write ``rows`` into the partitions of their files; other files keep theirs. A large file is written by several tasks."""
    (rows.repartitionByRange("file", "line_no").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file").parquet(path))


def loaded_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The rating rows loaded into the folder ``root`` so far."""
    spark.createDataFrame([], LOADED_SCHEMA).write.mode("append").partitionBy("file").parquet(f"{root}/ratings")  # makes a missing table
    return spark.read.schema(LOADED_SCHEMA).parquet(f"{root}/ratings").select(*LOADED_COLUMNS)


def pending_rating_files(lines: DataFrame, loaded_files: DataFrame | None) -> DataFrame:
    """Rating file paths in the landing lines that are not yet loaded, with their drop date."""
    files = (lines.where(file_name("file").startswith("ratings"))
             .select("file", drop_date("file").alias("drop")).distinct())
    if loaded_files is not None:
        files = files.join(loaded_files.select("file"), "file", "left_anti")
    return files


def incremental_rating_load(lines: DataFrame, root: str, drops: list[str] | None = None) -> DataFrame:
    """Load all pending rating files into the folder ``root`` and return all rows loaded so far.

    ``drops`` limits the run to those drop dates (None: every pending drop).
    A path delivered twice counts once: its lines are keyed by (file, line_no). Files without a loadable line are
    looked at again by each run.
    """
    spark = lines.sparkSession
    pending = pending_rating_files(lines, loaded_ratings(spark, root).select("file").distinct())
    if drops is not None:
        pending = pending.where(F.col("drop").isin(drops))
    pending = cut_lineage(pending)
    if not pending.isEmpty():
        loaded = load_rating_lines(lines.join(pending.select("file"), "file", "left_semi"))
        write_by_file(loaded.quarantine.dropDuplicates(["file", "line_no", "reason"]), f"{root}/quarantine")
        write_by_file(loaded.rows.dropDuplicates(["file", "line_no"]).select(*LOADED_COLUMNS), f"{root}/ratings")
    return loaded_ratings(spark, root)


def latest_movie_catalogue(movies: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Merge loaded catalogue drops into the catalogue; the newest version of a movie wins.

    Versions of a movieId are ordered: the catalogue row first, then export
    rows by drop date, file path and line number. The winner replaces title and
    genres together (nulls included); ``source`` is ``catalogue`` or the path.
    """
    base = movies.select("movieId", F.struct(
        F.lit(0).alias("o"), F.lit("").alias("d"), F.lit("").alias("f"), F.lit(0).cast("long").alias("n"),
        F.col("title"), F.col("genres"), F.lit("catalogue").alias("source")).alias("v"))
    drops = export_rows.select("movieId", F.struct(
        F.lit(1).alias("o"), drop_date("file").alias("d"), F.col("file").alias("f"), F.col("line_no").alias("n"),
        F.col("title"), F.col("genres"), F.col("file").alias("source")).alias("v"))
    return (base.unionByName(drops).groupBy("movieId").agg(F.max("v").alias("v"))
            .select("movieId", "v.title", "v.genres", "v.source"))


# Reference answer in DuckDB SQL over the table ``export_lines``: the typed rating
# load, splitting lines at commas (rating files hold no quoted fields).
LOAD_RATING_EXPORT_SQL = r"""
WITH l AS (
  SELECT file, line_no, regexp_replace(line, '\r$', '') AS line FROM export_lines
  WHERE regexp_extract(file, '[^/]*$') LIKE 'ratings%' AND line_no <> 1),
f AS (SELECT file, line_no, string_split(line, ',') AS p FROM l WHERE line <> '')
SELECT file, line_no, CAST(trim(p[1]) AS BIGINT) AS userId, CAST(trim(p[2]) AS BIGINT) AS movieId,
       nullif(p[3], '') AS rating, CAST(trim(p[4]) AS BIGINT) AS "timestamp"
FROM f
WHERE len(p) >= 4 AND regexp_full_match(trim(p[1]), '[+-]?[0-9]+')
  AND regexp_full_match(trim(p[2]), '[+-]?[0-9]+') AND regexp_full_match(trim(p[4]), '[+-]?[0-9]+')
"""

INCREMENTAL_EXPORT_LOAD_SQL = f"""
SELECT DISTINCT * FROM ({LOAD_RATING_EXPORT_SQL})
"""
