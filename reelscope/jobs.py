"""Runnable jobs: each reads the tables it needs from a data folder and runs one query.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with their
usual defaults, and returns the result as a DataFrame. Jobs that must persist
a table write it under ``out_dir`` (by default a fresh folder in the shared
``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.plans import (
    activity,
    catalogue,
    graph,
    history,
    loading,
    lookalikes,
    new_releases,
    publishing,
    quality,
    rankings,
    recommend,
    report_history,
    reports,
    resent_files,
    similarity,
    sketches,
    sql_reports,
    tastes,
    trends,
    unified,
)
from reelscope.session import cut_lineage, work_path
from reelscope.sinks.versioned import TableSet
from reelscope.sources.landing import drop_date, load_movie_lines, load_rating_lines
from reelscope.sources.tables import read_table
from reelscope.streaming.queries import stream_rating_ingest


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a new version into a folder of its own under ``table``, and return it; earlier versions stay."""
    return _write_and_read(df, f"{table}/run-{uuid.uuid4().hex[:12]}")


def best_rated_items(spark: SparkSession, tables_dir: str,
                     min_count: int = reports.DEFAULT_MIN_COUNT,
                     k: int = reports.DEFAULT_K) -> DataFrame:
    """Best-rated movies among those with at least ``min_count`` ratings."""
    return reports.best_rated_items(_movies(spark, tables_dir), _ratings(spark, tables_dir),
                                    min_count=min_count, k=k)


def most_rated_items(spark: SparkSession, tables_dir: str,
                     k: int = reports.DEFAULT_K) -> DataFrame:
    """The k most-rated movies."""
    return reports.most_rated_items(_movies(spark, tables_dir), _ratings(spark, tables_dir), k=k)


def tag_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per genre tag, weighted by rating."""
    return reports.tag_average_rating(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Per-movie aggregate, written to a table for reuse and read back."""
    path = out_dir or work_path(spark, "movie_rating_stats")
    return _write_and_read(reports.movie_rating_stats(_ratings(spark, tables_dir)), path)


# --- quality checks -------------------------------------------------------

def rating_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rating rows that break a data rule, with the reason, written to a table."""
    path = out_dir or work_path(spark, "rating_quarantine")
    return _write_and_read(quality.rating_quarantine(_ratings(spark, tables_dir), _movies(spark, tables_dir)), path)


def duplicate_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows occurring more than once, with their copy counts."""
    return quality.duplicate_rating_rows(_ratings(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings naming movies missing from the catalogue, per missing movie."""
    return quality.orphan_ratings(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue movies without any rating row."""
    return quality.unrated_movies(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def rating_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the raw score texts."""
    return quality.rating_score_profile(_ratings(spark, tables_dir))


def catalogue_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows the stored tables would refuse, with the reason."""
    return quality.catalogue_constraint_check(_movies(spark, tables_dir))


# --- catalogue ----------------------------------------------------------------

def title_year_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie titles split into name and release year or year range."""
    return catalogue.title_year_parse(_movies(spark, tables_dir))


def movie_genre_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per movie and genre tag occurrence."""
    return catalogue.movie_genre_bridge(_movies(spark, tables_dir))


def genre_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies per pair of co-occurring genre tags."""
    return catalogue.genre_pair_counts(_movies(spark, tables_dir))


def tag_pair_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often pairs of genre tags stand together than by chance."""
    return sql_reports.tag_pair_lift(_movies(spark, tables_dir))


def genre_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies and rating rows per genre tag."""
    return catalogue.genre_rating_counts(_movies(spark, tables_dir), _ratings(spark, tables_dir))


# --- activity and distributions -------------------------------------------

def movie_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct raters per movie."""
    return activity.movie_distinct_raters(_ratings(spark, tables_dir))


def most_active_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most rating rows."""
    return activity.most_active_users(_ratings(spark, tables_dir), k=k)


def movie_popularity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated movie ranked by its rating rows."""
    return activity.movie_popularity_rank(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rater activity, mean valid score and active period."""
    return activity.user_rating_stats(_ratings(spark, tables_dir))


def monthly_rating_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating activity per calendar month."""
    return activity.monthly_rating_volume(_ratings(spark, tables_dir))


def movie_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating counts per movie and calendar month."""
    return activity.movie_monthly_counts(_ratings(spark, tables_dir))


def movie_yearly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean valid score per movie and rating year."""
    return activity.movie_yearly_average(_ratings(spark, tables_dir))


def genre_yearly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid score per genre tag and rating year."""
    return activity.genre_yearly_average(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rater and genre tag: pairs and mean valid score."""
    return activity.user_genre_profile(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def movie_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per movie and valid score."""
    return activity.movie_score_histogram(_ratings(spark, tables_dir))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall distribution of valid scores."""
    return activity.score_distribution(_ratings(spark, tables_dir))


# --- per-group rankings ---------------------------------------------------

def genre_best_rated(spark: SparkSession, tables_dir: str, min_count: int = reports.DEFAULT_MIN_COUNT,
                     k: int = reports.DEFAULT_K) -> DataFrame:
    """Per genre tag, the k best-rated movies with enough ratings."""
    return rankings.genre_best_rated(_movies(spark, tables_dir), _ratings(spark, tables_dir), min_count, k)


def genre_most_rated(spark: SparkSession, tables_dir: str, k: int = reports.DEFAULT_K) -> DataFrame:
    """Per genre tag, the k most-rated movies."""
    return rankings.genre_most_rated(_movies(spark, tables_dir), _ratings(spark, tables_dir), k)


def release_year_best_rated(spark: SparkSession, tables_dir: str, min_count: int = reports.DEFAULT_MIN_COUNT,
                            k: int = reports.DEFAULT_K) -> DataFrame:
    """Per release year, the k best-rated movies with enough ratings."""
    return rankings.release_year_best_rated(_movies(spark, tables_dir), _ratings(spark, tables_dir),
                                            min_count, k)


# --- rating history -------------------------------------------------------

def latest_rating_per_pair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings deduplicated to the latest per (user, movie), written to a table."""
    path = out_dir or work_path(spark, "latest_rating_per_pair")
    return _write_and_read(history.latest_rating_per_pair(_ratings(spark, tables_dir)), path)


def rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-rated (user, movie) pairs with first and latest rating."""
    return history.rating_changes(_ratings(spark, tables_dir))


def movie_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median valid score per movie."""
    return history.movie_median_rating(_ratings(spark, tables_dir))


def user_rating_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Sessions of rating activity per user, split at gaps longer than ``gap`` seconds."""
    return history.user_rating_sessions(_ratings(spark, tables_dir), gap=gap)


# --- landing-area loads ---------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def load_movie_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed catalogue rows from the landing CSV files; bad lines go to quarantine."""
    loaded = load_movie_lines(_lines(spark, tables_dir))
    root = out_dir or work_path(spark, "load_movie_export")
    _write_version(loaded.quarantine, f"{root}/quarantine")
    return _write_version(loaded.rows, f"{root}/movies")


def load_rating_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rating rows from the landing CSV files; bad lines go to quarantine."""
    loaded = load_rating_lines(_lines(spark, tables_dir))
    root = out_dir or work_path(spark, "load_rating_export")
    _write_version(loaded.quarantine, f"{root}/quarantine")
    return _write_version(loaded.rows, f"{root}/ratings")


def incremental_export_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            drops: list[str] | None = None) -> DataFrame:
    """Load pending rating drops, each file path once, and return the loaded table.

    Rerunning with the same ``out_dir`` skips every path already loaded.
    """
    return loading.incremental_rating_load(_lines(spark, tables_dir), out_dir or work_path(spark, "incremental_export_load"), drops)


def latest_movie_catalogue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue merged with every loaded catalogue drop, written as a new table version."""
    drops = load_movie_lines(_lines(spark, tables_dir)).rows
    merged = loading.latest_movie_catalogue(_movies(spark, tables_dir), drops)
    return _write_version(merged, f"{out_dir or work_path(spark, 'latest_movie_catalogue')}/movies")


# --- publishing -----------------------------------------------------------

# Run time stamped on published rows when the caller gives none.
DEFAULT_RUN_TIME = _dt.datetime(2026, 12, 1, tzinfo=_dt.timezone.utc)


def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {report: read_table(spark, tables_dir, f"stored_{report}")
            for report in ("best_rated", "tag_average", "most_rated")}


def _publish_one(spark, tables_dir, report, out_dir, now, batch_fn):
    tables = TableSet(spark, out_dir or work_path(spark, f"publish_{report}"))
    after = publishing.publish(tables, _stored(spark, tables_dir), {report: batch_fn()}, now)
    return after[publishing.TABLES[report]]


def publish_best_rated(spark: SparkSession, tables_dir: str, min_count: int = reports.DEFAULT_MIN_COUNT,
                       k: int = reports.DEFAULT_K, now: _dt.datetime = DEFAULT_RUN_TIME,
                       out_dir: str | None = None) -> DataFrame:
    """Best-rated batch checked, converted and replaced by key into the stored table."""
    return _publish_one(spark, tables_dir, "best_rated", out_dir, now, lambda: publishing.best_rated_batch(
        _movies(spark, tables_dir), _ratings(spark, tables_dir), min_count, k))


def publish_tag_average(spark: SparkSession, tables_dir: str, now: _dt.datetime = DEFAULT_RUN_TIME,
                        out_dir: str | None = None) -> DataFrame:
    """Tag-average batch checked, converted and replaced by key into the stored table."""
    return _publish_one(spark, tables_dir, "tag_average", out_dir, now, lambda: publishing.tag_average_batch(
        _movies(spark, tables_dir), _ratings(spark, tables_dir)))


def publish_most_rated(spark: SparkSession, tables_dir: str, k: int = reports.DEFAULT_K,
                       now: _dt.datetime = DEFAULT_RUN_TIME, out_dir: str | None = None) -> DataFrame:
    """Most-rated batch checked, converted and replaced by key into the stored table."""
    return _publish_one(spark, tables_dir, "most_rated", out_dir, now, lambda: publishing.most_rated_batch(
        _movies(spark, tables_dir), _ratings(spark, tables_dir), k))


def publish_reports(spark: SparkSession, tables_dir: str, min_count: int = reports.DEFAULT_MIN_COUNT,
                    k: int = reports.DEFAULT_K, now: _dt.datetime = DEFAULT_RUN_TIME,
                    out_dir: str | None = None) -> DataFrame:
    """The whole job: all three reports from one fact scan, checked, then committed together."""
    root = out_dir or work_path(spark, "publish_reports")
    tables = TableSet(spark, root)
    return publishing.publish_reports(_movies(spark, tables_dir), _ratings(spark, tables_dir), tables,
                                      _stored(spark, tables_dir), f"{root}/_stats/run-{uuid.uuid4().hex[:12]}",
                                      min_count, k, now)


def publish_change_report(spark: SparkSession, tables_dir: str, min_count: int = reports.DEFAULT_MIN_COUNT,
                          k: int = reports.DEFAULT_K) -> DataFrame:
    """Which keys each report batch would insert, update, leave unchanged or keep."""
    return publishing.change_report(_movies(spark, tables_dir), _ratings(spark, tables_dir),
                                    _stored(spark, tables_dir), min_count, k,
                                    stats=cut_lineage(movie_rating_stats(spark, tables_dir)))


def export_reports_csv(spark: SparkSession, tables_dir: str, min_count: int = reports.DEFAULT_MIN_COUNT,
                       k: int = reports.DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """The three reports written as headed CSV files and read back."""
    return publishing.export_reports_csv(_movies(spark, tables_dir), _ratings(spark, tables_dir),
                                         out_dir or work_path(spark, "export_reports_csv"), min_count, k)


# --- sketches and sampling ------------------------------------------------

def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie, in bounded memory per movie."""
    return sketches.approx_distinct_raters(_ratings(spark, tables_dir))


def approx_monthly_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active raters per calendar month."""
    return sketches.approx_monthly_distinct_users(_ratings(spark, tables_dir))


def approx_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median valid score per movie."""
    return sketches.approx_median_rating(_ratings(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of all valid scores."""
    return sketches.approx_score_quantiles(_ratings(spark, tables_dir))


def approx_heavy_hitter_movies(spark: SparkSession, tables_dir: str, phi: float = 0.01) -> DataFrame:
    """Movies holding at least a ``phi`` share of all rating rows."""
    return sketches.approx_heavy_hitter_movies(_ratings(spark, tables_dir), phi=phi)


def stratified_rating_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                             seed: int = 42) -> DataFrame:
    """A reproducible sample keeping the same fraction of every movie's ratings."""
    return sketches.stratified_rating_sample(_ratings(spark, tables_dir), fraction=fraction, seed=seed)


# --- recommendation models ------------------------------------------------

def rating_baseline_biases(spark: SparkSession, tables_dir: str, lam: float = 10.0) -> DataFrame:
    """Global mean plus regularised user and movie offsets fitted to the latest valid scores."""
    return recommend.rating_baseline_biases(_ratings(spark, tables_dir), lam=lam)


def rating_prediction(spark: SparkSession, tables_dir: str, lam: float = 10.0) -> DataFrame:
    """Predicted scores for later (user, movie) pairs, learned from earlier ones."""
    return recommend.rating_prediction(_ratings(spark, tables_dir), lam=lam)


def top_n_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten unrated catalogue movies per rater, judged on a time split."""
    return recommend.top_n_recommendations(_ratings(spark, tables_dir), _movies(spark, tables_dir), n=n)


def user_genre_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Raters grouped into k clusters by genre taste."""
    return recommend.user_genre_clusters(_ratings(spark, tables_dir), _movies(spark, tables_dir), k=k)


def similar_movies_by_factors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Nearest movies in a learned latent factor space."""
    return recommend.similar_movies_by_factors(_ratings(spark, tables_dir), _movies(spark, tables_dir), k=k)


# --- movie pairs ----------------------------------------------------------

def movie_co_rating_counts(spark: SparkSession, tables_dir: str, min_co: int = 20) -> DataFrame:
    """Movie pairs rated by at least ``min_co`` of the same users."""
    return similarity.movie_co_rating_counts(_ratings(spark, tables_dir), min_co)


def movie_cosine_similarity(spark: SparkSession, tables_dir: str, min_co: int = 20) -> DataFrame:
    """Cosine similarity of movies' score vectors, for pairs with enough shared raters."""
    return similarity.movie_cosine_similarity(_ratings(spark, tables_dir), min_co)


def rating_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the graph linking users to the movies they rated."""
    return graph.rating_graph_components(_ratings(spark, tables_dir))


def bayesian_best_rated(spark: SparkSession, tables_dir: str, prior_count: int = 100,
                        k: int = reports.DEFAULT_K) -> DataFrame:
    """The k best movies by mean score damped towards the overall mean."""
    return rankings.bayesian_best_rated(_movies(spark, tables_dir), _ratings(spark, tables_dir), prior_count, k)


def rerating_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, how re-raters moved their scores between first and latest rating."""
    return history.rerating_shift(_ratings(spark, tables_dir))


# --- trends and tables from several sources ---------------------------------

def rater_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month in which raters started, how many still rate in each later month."""
    return trends.rater_retention(_ratings(spark, tables_dir))


def movie_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie and month, count and mean score of the last twelve months, and the mean of the twelve before."""
    return trends.movie_rating_trend(_ratings(spark, tables_dir))


def duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue entries that name the same movie, with the one to keep."""
    return unified.duplicate_movies(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def catalogue_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each movie's title and genres over the catalogue drops, written as a new table version."""
    drops = load_movie_lines(_lines(spark, tables_dir)).rows
    versions = unified.catalogue_history(_movies(spark, tables_dir), drops)
    return _write_version(versions, f"{out_dir or work_path(spark, 'catalogue_history')}/history")


def unified_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current rating per user and movie from stored ratings, file drops and the live log; others go to quarantine.

    Rerunning with the same ``out_dir`` reads only new files and log records.
    """
    root = out_dir or work_path(spark, "unified_ratings")
    rows = unified.all_ratings(_ratings(spark, tables_dir), incremental_export_load(spark, tables_dir, f"{root}/files"),
                               stream_rating_ingest(spark, tables_dir, f"{root}/stream"))
    rows = _write_version(rows, f"{root}/all")  # read by both outputs
    _write_version(unified.rejected_ratings(rows), f"{root}/quarantine")
    return _write_version(unified.current_ratings(rows), f"{root}/ratings")


def refresh_reports_from_files(spark: SparkSession, tables_dir: str, min_count: int = reports.DEFAULT_MIN_COUNT,
                               k: int = reports.DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """The nightly job: load new catalogue and rating files, then recompute the three reports over all of them.

    Rerunning with the same ``out_dir`` loads only files that it has not loaded yet.
    """
    root = out_dir or work_path(spark, "refresh_reports_from_files")
    loaded = incremental_export_load(spark, tables_dir, f"{root}/files")
    drops = load_movie_lines(_lines(spark, tables_dir))
    _write_version(drops.quarantine, f"{root}/movie_quarantine")
    movies = _write_version(loading.latest_movie_catalogue(_movies(spark, tables_dir), drops.rows), f"{root}/movies")
    columns = ["userId", "movieId", "rating", "timestamp"]
    facts = _write_version(_ratings(spark, tables_dir).select(columns).unionByName(loaded.select(columns)), f"{root}/ratings")
    stats = _write_version(reports.movie_rating_stats(facts), f"{root}/movie_stats")
    return _write_version(publishing.report_rows(movies, stats, min_count, k), f"{root}/reports")


def rating_as_catalogued(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every current rating with the title and genres that its movie had when it was rated, written to a table."""
    root = out_dir or work_path(spark, "rating_as_catalogued")
    current = unified_ratings(spark, tables_dir, f"{root}/ratings")
    history = catalogue_history(spark, tables_dir, f"{root}/catalogue")
    return _write_version(unified.rating_as_catalogued(current, history), f"{root}/catalogued")


def backfill_reports(spark: SparkSession, tables_dir: str, dates: list[str] | None = None, min_count: int = reports.DEFAULT_MIN_COUNT,
                     k: int = reports.DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """The three reports as the nightly job would have given them after each drop date, written to a table by date.

    ``dates`` limits the run to some drop dates (None: all, one for each day with files). Rerunning with the same
    ``out_dir`` replaces only the dates of the run; the whole table is returned.
    """
    path = f"{out_dir or work_path(spark, 'backfill_reports')}/report_history"
    lines = _lines(spark, tables_dir)
    landed = lines.select(drop_date("file").alias("drop_date")).where("drop_date != ''").distinct()
    days = sorted(r.drop_date for r in (landed if dates is None else landed.where(F.col("drop_date").isin(dates))).collect())
    loaded = load_rating_lines(lines).rows.dropDuplicates(["file", "line_no"])  # a path delivered twice counts once
    states = cut_lineage(report_history.movie_states(_movies(spark, tables_dir), _ratings(spark, tables_dir), load_movie_lines(lines).rows, loaded))
    rows = report_history.report_history(states, days, min_count, k)
    rows.repartition("drop_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("drop_date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def resent_landing_files(spark: SparkSession, tables_dir: str, min_share: float = 0.8) -> DataFrame:
    """Landed files that repeat most of an earlier file's lines under another path."""
    return resent_files.resent_landing_files(_lines(spark, tables_dir), min_share)


# --- tastes of the viewer panel ---------------------------------------------

def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "panel_ratings")


def panel_top_n_recommendations(spark: SparkSession, tables_dir: str, n: int = 10, cutoff: int = recommend.DEFAULT_CUTOFF,
                                out_dir: str | None = None) -> DataFrame:
    """Ten unrated catalogue movies for each panel viewer, by what they like, written to a table.

    Learned from ratings before ``cutoff``. The table ``hits`` beside it says how many of them the viewers liked
    later, and how many of the most-rated movies.
    """
    root = out_dir or work_path(spark, "panel_top_n_recommendations")
    ratings, movies = _panel(spark, tables_dir), _movies(spark, tables_dir)
    train, test = recommend.time_split(ratings, cutoff)
    popular = cut_lineage(recommend.top_n_recommendations(ratings, movies, n, cutoff))
    run = f"run-{uuid.uuid4().hex[:12]}"
    personal = _write_and_read(tastes.personal_recommendations(cut_lineage(train), popular, movies, n), f"{root}/recommendations/{run}")
    tastes.hits({"personal": personal, "most rated": popular}, test).write.parquet(f"{root}/hits/{run}")
    return personal


def new_release_picks(spark: SparkSession, tables_dir: str, k: int = reports.DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """Newly delivered movies that suit each panel viewer's taste in genres, written to a table."""
    movies = _movies(spark, tables_dir)
    catalogue = loading.latest_movie_catalogue(movies, load_movie_lines(_lines(spark, tables_dir)).rows)
    picks = new_releases.new_release_picks(new_releases.viewer_tastes(_panel(spark, tables_dir), movies), new_releases.new_movies(movies, catalogue), k)
    return _write_version(picks, f"{out_dir or work_path(spark, 'new_release_picks')}/picks")


def movies_liked_together(spark: SparkSession, tables_dir: str, min_viewers: int = 20) -> DataFrame:
    """Sets of three or more movies that at least ``min_viewers`` panel viewers like as a whole."""
    return tastes.movies_liked_together(_panel(spark, tables_dir), min_viewers)


def next_movie_patterns(spark: SparkSession, tables_dir: str, min_viewers: int = 20) -> DataFrame:
    """Orders in which at least ``min_viewers`` panel viewers come to like movies."""
    return tastes.next_movie_patterns(_panel(spark, tables_dir), min_viewers)


# --- near copies, bursts and central movies ----------------------------------

def similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue titles of the same year that are one or two edits apart."""
    return lookalikes.similar_titles(_movies(spark, tables_dir))


def copied_rating_histories(spark: SparkSession, tables_dir: str, min_ratings: int = 20, min_likeness: float = 0.8) -> DataFrame:
    """Pairs of raters with nearly the same rating history."""
    return lookalikes.copied_rating_histories(_ratings(spark, tables_dir), min_ratings, min_likeness)


def rating_bursts(spark: SparkSession, tables_dir: str, min_strength: float = 25.0) -> DataFrame:
    """When each movie's share of all ratings changed most, and whether it did."""
    return trends.rating_bursts(_ratings(spark, tables_dir), min_strength)


def central_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies ranked by their place in the graph of raters and movies."""
    return graph.central_movies(_ratings(spark, tables_dir))
