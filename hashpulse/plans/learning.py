"""Queries that train a model and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashpulse.models import classifiers, forecast, lexicon, tag_meanings, themes
from hashpulse.plans.runs import JobContext
from hashpulse.sources.tables import TableReader


def polarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on human ratings and predict the polarity of the held-out lines."""
    ctx = JobContext(spark, data_dir)
    return classifiers.predict_held_out_polarity(ctx.read("rated_lines"), ctx.output)


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict topics from word features for lines without a topic term and for the last day's lines."""
    ctx = JobContext(spark, data_dir)
    return classifiers.predict_topics(
        ctx.read("feed_lines"), ctx.topic_rules(), ctx.output
    )


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word valences from human ratings, write them as a lexicon and join the known valences."""
    ctx = JobContext(spark, data_dir)
    return lexicon.join_known_valences(
        lexicon.write_lexicon(ctx.read("rated_lines"), ctx.output), ctx.read("lexicon")
    )


def topic_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly volume per topic for the last day, training on earlier days."""
    tables = TableReader(spark, data_dir)
    return forecast.forecast_last_day(tables.read("feed_lines"), tables.topic_rules())


def theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes, with representative words and hashtags, in lines that match no topic."""
    tables = TableReader(spark, data_dir)
    return themes.discover_themes(tables.read("feed_lines"), tables.topic_rules())


def similar_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match archived hashtags to more frequent synonyms, based on their context words."""
    return tag_meanings.similar_tags(TableReader(spark, data_dir).read("messages"))


def similar_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match hashtags to more frequent synonyms in posts on niche subjects, where synonyms are common."""
    return tag_meanings.similar_tags(TableReader(spark, data_dir).read("tagged_posts"))
