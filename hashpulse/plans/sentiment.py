"""Sentiment queries: the sentiment job, its individual steps, and reports on its scores."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashpulse.functions import text
from hashpulse.functions.payloads import topic_label
from hashpulse.functions.times import day_of
from hashpulse.jobs.topic_counts import TopicCounts
from hashpulse.operators import charts, moods, sentiment, upkeep
from hashpulse.plans.runs import JobContext, report_to_stderr
from hashpulse.sources.tables import TableReader
from hashpulse.streaming.charts import TopicSentiment
from hashpulse.streaming.flows import sentiment_flow
from hashpulse.streaming.moods import MoodShifts, TopicHistory

_DRILL = "recovery drill: failing on purpose between storing a batch and recording it as done"


def _classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return sentiment.classify(
        tables.read("feed_lines"), tables.topic_rules(), tables.vocabulary()
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip mentions, links and special characters from each line, as is done before scoring."""
    return (
        TableReader(spark, data_dir)
        .read("feed_lines")
        .select("line_id", text.clean_text("line").alias("cleaned"))
    )


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's score and polarity from the lexicon, degree modifiers, negation and contrast."""
    tables = TableReader(spark, data_dir)
    scored_df = sentiment.score(tables.read("feed_lines"), tables.vocabulary())
    return scored_df.select("line_id", "hits", "compound", "polarity")


def sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each line with the full rule set, including idioms and other special cases."""
    tables = TableReader(spark, data_dir)
    scored_df = sentiment.score_with_full_rules(
        tables.read("feed_lines"), tables.vocabulary()
    )
    return scored_df.select(
        "line_id", "hits", "neg", "neu", "pos", "compound", "polarity"
    )


def casual_line_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score informal lines with the full rule set, using valences from the ``idioms`` table."""
    tables = TableReader(spark, data_dir)
    idioms = sentiment.collect_idiom_valences(tables.read("idioms"))
    scored_df = sentiment.score_with_full_rules(
        tables.read("casual_lines"), tables.vocabulary(), idioms=idioms
    )
    return scored_df.select(
        "line_id", "hits", "neg", "neu", "pos", "compound", "polarity"
    )


def topic_polarity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived lines and whole messages by topic and polarity."""
    tables = TableReader(spark, data_dir)
    return moods.count_archive_polarities(
        tables.read("messages"), tables.topic_rules(), tables.vocabulary()
    )


def topic_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment chart's label and count arrays, the batch equivalent of the sentiment job's output."""
    return charts.build_topic_chart(
        moods.count_by_topic_polarity(_classified_lines(spark, data_dir))
    )


def running_topic_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment job's running totals at the end of each hour."""
    tables = TableReader(spark, data_dir)
    return moods.compute_running_hourly_totals(
        tables.read("feed_lines"), tables.topic_rules(), tables.vocabulary()
    )


def net_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive minus negative line counts per topic and day, with all subtotals."""
    return moods.net_sentiment(_classified_lines(spark, data_dir))


def extreme_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative lines per topic and day."""
    return moods.get_extreme_lines(_classified_lines(spark, data_dir))


def sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th, 25th, 50th, 75th and 95th score percentiles per topic and day."""
    return moods.compute_score_quantiles(_classified_lines(spark, data_dir))


def polarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by topic and polarity for neutral thresholds from 0 to 0.5."""
    return upkeep.sweep_polarity_thresholds(_classified_lines(spark, data_dir))


def sampled_polarity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's polarity shares from a random sample of 2,000 of its lines."""
    tables = TableReader(spark, data_dir)
    return moods.estimate_polarity_shares(
        tables.read("feed_lines"), tables.topic_rules(), tables.vocabulary()
    )


def word_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each lexicon word's positive and negative contributions to each topic's sentiment."""
    tables = TableReader(spark, data_dir)
    return moods.compute_word_contributions(
        tables.read("feed_lines"), tables.topic_rules(), tables.vocabulary()
    )


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line sentiment by hashtag."""
    tables = TableReader(spark, data_dir)
    return moods.aggregate_sentiment_by_tag(
        tables.read("feed_lines"), tables.vocabulary()
    )


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line sentiment by mentioned account."""
    tables = TableReader(spark, data_dir)
    return moods.aggregate_sentiment_by_mention(
        tables.read("feed_lines"), tables.vocabulary()
    )


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words missing from the lexicon, with the sentiment of the lines containing them."""
    tables = TableReader(spark, data_dir)
    return upkeep.find_lexicon_gaps(tables.read("feed_lines"), tables.vocabulary())


def rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of rule-based polarity against human ratings."""
    tables = TableReader(spark, data_dir)
    return upkeep.build_rating_confusion_matrix(
        tables.read("rated_lines"), tables.vocabulary()
    )


def topic_counts_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-interval counts, compact completed days into daily rows and return the table."""
    ctx = JobContext(spark, data_dir)
    job = TopicCounts(spark, ctx.output)
    job.add(_classified_lines(spark, data_dir))
    job.compact(
        before=ctx.read("feed_lines").agg(day_of(F.max("received_at"))).first()[0]
    )
    job.table.retire(grace_seconds=0)
    return job.table.read()


def topic_sentiment_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming sentiment job and return its final totals per topic and polarity."""
    ctx = JobContext(spark, data_dir)
    job = TopicSentiment(
        spark,
        ctx.output,
        ctx.topic_rules(),
        ctx.vocabulary(),
        listeners=[report_to_stderr],
    )
    job.catch_up(ctx.stream("feed_lines"), ctx.checkpoint)
    return job.totals.read().select(
        "topic", "polarity", topic_label().alias("label"), "total"
    )


def feed_to_sentiment_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline on raw deliveries and return the final sentiment chart bars."""
    ctx = JobContext(spark, data_dir)
    flow = sentiment_flow(
        spark,
        ctx.output,
        ctx.topic_rules(),
        ctx.vocabulary(),
        listeners=[report_to_stderr],
    )
    return charts.explode_bars(ctx.over("raw_messages", flow))


def topic_sentiment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure, restart the streaming job from its checkpoint and return the stored daily counts."""
    ctx = JobContext(spark, data_dir)
    rules = ctx.topic_rules()
    vocabulary = ctx.vocabulary()
    replayer = ctx.replay("feed_lines")

    def inject_failure(batch_id: int) -> None:
        raise RuntimeError(_DRILL)

    try:
        TopicHistory(spark, ctx.output, rules, vocabulary).play(
            replayer, ctx.checkpoint, after_batch=inject_failure
        )
    except StreamingQueryException as exc:
        if _DRILL not in str(exc):
            raise
    restarted_job = TopicHistory(spark, ctx.output, rules, vocabulary)
    restarted_job.play(replayer, ctx.checkpoint)
    return restarted_job.result()


def stream_mood_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each topic's hourly sentiment over the stream, with alerts for large shifts."""
    ctx = JobContext(spark, data_dir)
    job = MoodShifts(spark, ctx.output, ctx.topic_rules(), ctx.vocabulary())
    job.play(ctx.replay("feed_lines"), ctx.checkpoint)
    return job.result()
