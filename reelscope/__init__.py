"""reelscope: rating analytics on Spark.

From a movie catalogue with packed genre tags and a large table of user ratings,
reelscope computes the best-rated movies above a minimum number of ratings, the
most-rated movies and the average rating per genre tag, and publishes them into
stored tables by keyed replace. Around those three reports it offers data
quality checks, loaders for raw CSV drops, streaming ingestion of a rating log,
per-group rankings, time series, approximate sketches and recommendation models.

Every operator is a function from DataFrames to a DataFrame; the jobs in
:mod:`reelscope.jobs` read the tables from a folder and run one query each.
"""

__version__ = "0.1.0"
