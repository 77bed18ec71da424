"""Trained classifiers as alternatives to lexicon-based sentiment and rule-based topic assignment."""

from __future__ import annotations

import logging

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    size,
    transform,
    when,
)

from hashpulse.functions.text import clean_words, without_tags
from hashpulse.functions.times import day_of
from hashpulse.functions.valence import POLARITIES
from hashpulse.operators.frames import evaluate_once
from hashpulse.operators.topics import TopicRules
from hashpulse.session import cached, materialize, tidy

# Feature hashing avoids out-of-vocabulary words and keeps the model size independent of the feed size.
NUM_FEATURES = 1 << 16

# Each task returns a full gradient per iteration, so tasks with fewer ratings are not worth the overhead.
_RATINGS_PER_TASK = 40_000

logger = logging.getLogger(__name__)


def train(
    examples: DataFrame, classes: list[str], estimator: Estimator, output: str
) -> None:
    """Fit ``estimator`` on ``evidence`` (a string array) and ``truth`` labels, and save it to ``{output}/model``."""
    stages = [
        HashingTF(
            numFeatures=NUM_FEATURES,
            inputCol="evidence",
            outputCol="features",
            binary=True,
        ),
        estimator.setLabelCol("_class"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=classes),
    ]
    indexed = StringIndexerModel.from_labels(classes, "truth", "_class").transform(
        examples
    )
    Pipeline(stages=stages).fit(indexed).save(f"{output}/model")


def predict(df: DataFrame, output: str) -> DataFrame:
    """Apply a saved model to ``evidence``, adding the ``predicted`` class and its ``confidence``."""
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return (
        PipelineModel.load(f"{output}/model")
        .transform(df)
        .select(*df.columns, "predicted", confidence)
    )


def read_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the single row of evaluation metrics saved with a model.

    It contains the ``training_rows`` and held-out ``judged_rows`` counts, the holdout ``accuracy``,
    and the ``baseline`` accuracy of always predicting the majority class.
    """
    return spark.read.parquet(f"{output}/metrics")


def _write_metrics(
    predictions: DataFrame, label: Column, class_counts: dict[str, int], output: str
) -> None:
    majority_class = lit(max(class_counts, key=class_counts.get, default=None))
    predictions.agg(
        lit(sum(class_counts.values())).cast("bigint").alias("training_rows"),
        count(label).alias("judged_rows"),
        avg((label == col("predicted")).cast("int")).alias("accuracy"),
        avg((label == majority_class).cast("int")).alias("baseline"),
    ).write.parquet(f"{output}/metrics")
    logger.info(
        "%s: %s",
        output,
        read_metrics(predictions.sparkSession, output).first().asDict(),
    )


def _count_by_class(examples: DataFrame) -> dict[str, int]:
    return dict(sorted(examples.groupBy("truth").count().collect()))


def _with_constant_prediction(
    df: DataFrame, predicted: str | None, confidence: float | None
) -> DataFrame:
    return df.withColumns(
        {
            "predicted": lit(predicted).cast("string"),
            "confidence": lit(confidence).cast("double"),
        }
    )


def with_polarity_features(lines: DataFrame) -> DataFrame:
    """Add each line's unigrams and bigrams as ``evidence``. Bigrams let the model learn negation.

    An empty token is always appended so that there is a feature to train on even if no line has words.
    """
    words = col("_words")
    bigrams = transform(
        words, lambda word, position: concat_ws(" ", get(words, position - 1), word)
    )
    tokenized = evaluate_once(lines, _words=coalesce(clean_words("line"), array()))
    return tokenized.withColumn(
        "evidence", concat(words, bigrams, array(lit("")))
    ).drop("_words")


def predict_held_out_polarity(rated_lines: DataFrame, output: str) -> DataFrame:
    """Train a logistic regression on the valid training ratings and predict the holdout set.

    The holdout accuracy is saved for ``read_metrics``. With fewer than two distinct training labels, no
    model is trained: the only label is predicted, or 'neutral' if there is none.
    """
    valid_label = when(col("label").isin(*POLARITIES), col("label"))
    training = (
        rated_lines.filter(~col("holdout"))
        .select("line", valid_label.alias("truth"))
        .dropna(subset="truth")
    )
    class_counts = _count_by_class(training)
    holdout = with_polarity_features(rated_lines.filter("holdout"))
    if len(class_counts) < 2:
        predictions = _with_constant_prediction(
            holdout, next(iter(class_counts), "neutral"), float(len(class_counts))
        )
    else:
        _train_polarity(training, class_counts, output)
        predictions = predict(holdout, output)
    result = materialize(
        predictions.select("rating_id", "label", "predicted", "confidence")
    )
    _write_metrics(result, valid_label, class_counts, output)
    return result


def _train_polarity(
    training: DataFrame, class_counts: dict[str, int], output: str
) -> None:
    n_rows = sum(class_counts.values())
    n_partitions = min(
        n_rows // _RATINGS_PER_TASK + 1,
        training.sparkSession.sparkContext.defaultParallelism,
    )
    # Few words carry sentiment. L1 regularization selects them and can be relaxed as the training set grows.
    estimator = LogisticRegression(
        regParam=0.7 / n_rows**0.5, elasticNetParam=1.0, maxIter=15
    )
    with cached(
        with_polarity_features(training.repartition(n_partitions)).drop("line")
    ) as examples:
        train(examples, list(class_counts), estimator, output)


def with_topic_features(lines: DataFrame) -> DataFrame:
    """Add each line's non-tag words as ``evidence`` and drop lines with none. Tags would leak the topic label."""
    return evaluate_once(lines, evidence=clean_words(without_tags("line"))).filter(
        size("evidence") > 0
    )


@tidy
def predict_topics(lines: DataFrame, rules: TopicRules, output: str) -> DataFrame:
    """Train naive Bayes on the lines labelled by the topic rules and predict the remaining lines.

    The last day is held out, and the accuracy on it is saved for ``read_metrics``. With fewer than two
    training topics, no model is trained: the only topic is predicted, or null if there is none.
    """
    last_day = lines.agg(day_of(F.max("received_at"))).scalar()
    dataset = materialize(
        rules.assign(with_topic_features(lines)).select(
            "line_id",
            "evidence",
            col("topic").alias("rule_topic"),
            when(day_of("received_at") < last_day, col("topic")).alias("truth"),
        )
    )
    training = dataset.filter(col("truth").isNotNull())
    to_predict = dataset.filter(isnull("truth"))
    class_counts = _count_by_class(training)
    if len(class_counts) < 2:
        predictions = _with_constant_prediction(
            to_predict, next(iter(class_counts), None), 1.0 if class_counts else None
        )
    else:
        train(training, list(class_counts), NaiveBayes(smoothing=0.2), output)
        predictions = predict(to_predict, output)
    result = materialize(
        predictions.select("line_id", "rule_topic", "predicted", "confidence")
    )
    _write_metrics(result, col("rule_topic"), class_counts, output)
    return result
