"""Models learned from the catalog: genre from text, rating from content features.

Both use Spark ML pipelines, so feature extraction and training run on the
executors. Held-out evaluation keeps the rows whose movie_id is divisible by
``HOLDOUT_MODULUS`` out of training and scores them; the evaluation numbers
are returned with the predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF, IDF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.features import UNKNOWN_GENRE, primary_genre

HOLDOUT_MODULUS = 5
TEXT_FEATURES = 1 << 18
MIN_VOTES_FOR_TRAINING = 10


@dataclass
class Trained:
    predictions: DataFrame
    metrics: dict[str, float]


def _holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    held = (F.col("movie_id") % HOLDOUT_MODULUS) == 0
    return df.where(~held), df.where(held)


def _genre_pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    index = StringIndexer(inputCol="primary_genre", outputCol="label", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5)
    return Pipeline(stages=[tokens, tf, idf, index, nb])


def genre_classifier(dim: DataFrame) -> Trained:
    """Predict the primary genre of Unknown-genre movies from title and overview text.

    Reads dim_movie, where each row carries its overview and the genres its
    content-features row derives the primary genre from, so features and text
    stay paired row by row without a join.
    """
    base = dim.select(
        "movie_id",
        primary_genre(F.col("genres_json")).alias("primary_genre"),
        F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")), F.col("overview")).alias("text"),
    ).where(F.col("movie_id").isNotNull() & F.col("overview").isNotNull())
    labelled = base.where(F.col("primary_genre") != UNKNOWN_GENRE)
    unknown = base.where(F.col("primary_genre") == UNKNOWN_GENRE)

    train, held = _holdout(labelled)
    model = _genre_pipeline().fit(train)
    accuracy = MulticlassClassificationEvaluator(
        labelCol="label", predictionCol="prediction", metricName="accuracy"
    ).evaluate(model.transform(held))

    final = _genre_pipeline().fit(labelled)
    names = final.stages[3].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=names)
    # The label column is not used for prediction; give it a known value.
    predicted = to_name.transform(final.transform(unknown.withColumn("primary_genre", F.lit(names[0]))))
    per_movie = predicted.groupBy("movie_id").agg(F.min("predicted_genre").alias("predicted_genre"))
    return Trained(per_movie, {"held_out_accuracy": accuracy})


def _rating_pipeline() -> Pipeline:
    genre = StringIndexer(inputCol="primary_genre", outputCol="genre_ix", handleInvalid="keep")
    lang = StringIndexer(inputCol="lang", outputCol="lang_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["genre_ix", "lang_ix"], outputCols=["genre_vec", "lang_vec"], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["genre_vec", "lang_vec", "runtime_f", "year_f", "popularity_f", "has_runtime", "has_year"],
        outputCol="features",
    )
    gbt = GBTRegressor(featuresCol="features", labelCol="vote_average", maxIter=60, maxDepth=4, stepSize=0.1, seed=7)
    return Pipeline(stages=[genre, lang, onehot, assemble, gbt])


def _rating_inputs(features: DataFrame) -> DataFrame:
    return features.select(
        "movie_id",
        "vote_average",
        "vote_count",
        F.coalesce(F.nullif("primary_genre", F.lit("")), F.lit(UNKNOWN_GENRE)).alias("primary_genre"),
        F.coalesce(F.nullif("original_language", F.lit("")), F.lit("(none)")).alias("lang"),
        F.coalesce(F.col("runtime").cast("double"), F.lit(0.0)).alias("runtime_f"),
        F.coalesce(F.col("release_year").cast("double"), F.lit(0.0)).alias("year_f"),
        F.coalesce(F.col("popularity"), F.lit(0.0)).alias("popularity_f"),
        F.col("runtime").isNotNull().cast("double").alias("has_runtime"),
        F.col("release_year").isNotNull().cast("double").alias("has_year"),
    )


def rating_model(features: DataFrame) -> Trained:
    """Predict ratings (0 to 10) of movies without votes from genre, runtime, year, language and popularity."""
    rows = _rating_inputs(features)
    training = rows.where(
        F.col("movie_id").isNotNull() & (F.col("vote_count") >= MIN_VOTES_FOR_TRAINING) & F.col("vote_average").isNotNull()
    )
    train, held = _holdout(training)
    model = _rating_pipeline().fit(train)
    mean = train.agg(F.avg("vote_average")).first()[0]
    scored = model.transform(held)
    rmse = RegressionEvaluator(labelCol="vote_average", predictionCol="prediction", metricName="rmse").evaluate(scored)
    baseline = RegressionEvaluator(labelCol="vote_average", predictionCol="baseline", metricName="rmse").evaluate(
        held.withColumn("baseline", F.lit(mean))
    )
    final = _rating_pipeline().fit(training)
    targets = rows.where(
        F.col("movie_id").isNotNull() & ((F.col("vote_count") == 0) | F.col("vote_average").isNull())
    )
    predicted = final.transform(targets.withColumn("vote_average", F.coalesce("vote_average", F.lit(0.0))))
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0))
    per_movie = predicted.groupBy("movie_id").agg(F.avg(clipped).alias("predicted_rating"))
    return Trained(per_movie, {"held_out_rmse": rmse, "baseline_rmse": baseline})
