"""What a film will earn, learnt from released films and known before its release."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that hold one number a film, and those that hold a set of words.
NUMBERS = ["log_budget", "log_runtime", "no_runtime", "year", "in_series", "homepage"]
WORDS = ["genre_words", "studio_words", "language_words"]


def _films(movies: DataFrame) -> DataFrame:
    """One row a film with budget, revenue and date: the largest values and the earliest date of its rows."""
    runtime = F.max("runtime")
    has_runtime = F.coalesce(runtime > 0, F.lit(False))

    def words(column: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.transform(column, lambda x: x.id.cast("string"))))))

    films = movies.where("id IS NOT NULL").groupBy("id").agg(
        F.max("budget").alias("budget"),
        F.max("revenue").alias("revenue"),
        F.min("release_date").alias("released"),
        F.when(has_runtime, F.log(runtime.cast("double"))).otherwise(0.0).alias("log_runtime"),
        (~has_runtime).cast("double").alias("no_runtime"),
        F.max(F.col("belongs_to_collection").isNotNull().cast("double")).alias("in_series"),
        F.max(F.col("homepage").isNotNull().cast("double")).alias("homepage"),
        F.array_compact(words("genres")).alias("genre_words"),
        F.array_compact(words("production_companies")).alias("studio_words"),
        F.array_sort(F.collect_set("original_language")).alias("language_words"),
    )
    return films.where("budget > 0 AND revenue > 0 AND released IS NOT NULL").withColumns({
        "log_budget": F.log(F.col("budget").cast("double")),
        "log_revenue": F.log(F.col("revenue").cast("double")),
        "year": F.year("released").cast("double"),
    })


def predict_movie_revenue(movies: DataFrame, cutoff: str = "2010-01-01", regularisation: float = 0.1) -> DataFrame:
    """Learn from films released before ``cutoff`` and predict the revenue of all others.

    A ridge regression of the logarithm of revenue on budget, runtime, year, genres, studios and
    language; popularity and votes come after a release and are no inputs. Predictions stay within
    the revenues learnt from. Without films to learn from, a film is expected to earn its budget.
    """
    films = _films(movies).checkpoint()
    before = F.col("released") < F.lit(cutoff).cast("date")
    train, later = films.where(before), films.where(~before)
    lowest, highest = train.agg(F.min("log_revenue"), F.max("log_revenue")).first()
    if lowest is None:
        return later.select("id", "revenue", F.col("budget").cast("double").alias("prediction"))
    # a word that fewer than five films share says little about others
    known = [w for w in WORDS if not train.select(F.explode(w).alias("w")).groupBy("w").count().where("count >= 5").isEmpty()]
    model = Pipeline(stages=[
        *[CountVectorizer(inputCol=w, outputCol=f"{w}_vector", minDF=5, binary=True) for w in known],
        VectorAssembler(inputCols=[*NUMBERS, *[f"{w}_vector" for w in known]], outputCol="features"),
        LinearRegression(labelCol="log_revenue", predictionCol="log_prediction", regParam=regularisation),
    ]).fit(train)
    inside = F.least(F.greatest("log_prediction", F.lit(lowest)), F.lit(highest))
    return model.transform(later).select("id", "revenue", F.exp(inside).alias("prediction"))
