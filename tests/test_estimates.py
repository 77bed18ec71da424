"""Tests that sketch and sample estimates stay within their stated error bounds of the exact counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, shiftrightunsigned, when, xxhash64

from hashpulse.jobs.summaries import AuthorReach, TagUseSummary
from hashpulse.operators import moods
from hashpulse.operators.sampling import sample_per_group
from hashpulse.operators.sketches import CountMinSketch
from hashpulse.plans.catalog import QUERIES
from hashpulse.plans.common_sql import LINE_TAGS, build_classified_cte
from hashpulse.sources.tables import TableReader
from hashpulse.streaming.open_tags import HeavyHitters
from tests.helpers import at, fetch, lines, messages, collect_sorted_rows, term_list

parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "awkward"])


def get_exact_tag_counts(data_dir):
    return Counter(
        dict(
            fetch(
                data_dir,
                f"WITH {LINE_TAGS} SELECT tag, count(*) FROM line_tags GROUP BY tag",
            )
        )
    )


def assert_heavy_hitters(result_df, exact_counts):
    reported = {tag: rest for tag, *rest in collect_sorted_rows(result_df)}
    total_count = exact_counts.total()
    assert {tag for tag, n in exact_counts.items() if n >= 0.005 * total_count} <= set(
        reported
    )
    for tag, (estimate, reported_total) in reported.items():
        assert exact_counts[tag] >= 0.004 * total_count
        assert 0 <= exact_counts[tag] - estimate <= 0.001 * total_count
        assert reported_total == total_count


@parametrize_datasets
def test_heavy_hitters_within_error_bounds(spark, data_dirs, tables):
    assert_heavy_hitters(
        QUERIES["heavy_hitter_tags"](spark, data_dirs[tables]),
        get_exact_tag_counts(data_dirs[tables]),
    )


def test_heavy_hitters_state_stays_bounded_with_many_rare_tags(spark, tmp_path):
    job = HeavyHitters(spark, tmp_path / "output")
    exact_counts = Counter()
    for batch_id in range(3):
        tags = (
            [f"#rare{batch_id}_{n}" for n in range(5000)]
            + ["#steady"] * 27
            + ["#short"] * 20
            + [f"#burst{batch_id}"] * 90
        )
        exact_counts.update(tags)
        job.process(job.prepare(lines(spark, *tags)), batch_id)
        assert job.summary.read().count() <= 2001
    assert_heavy_hitters(job.result(), exact_counts)


@parametrize_datasets
def test_reach_estimates_within_error_bounds(spark, data_dirs, tables):
    sql = r"""
        WITH uses AS (
            SELECT DISTINCT lower(unnest(regexp_split_to_array(text, '[ \r\n]'))) AS tag,
                   created_at::DATE AS day, author_id
            FROM messages WHERE author_id IS NOT NULL
        )
        SELECT tag, days.day, count(DISTINCT author_id) FILTER (uses.day = days.day), count(DISTINCT author_id)
        FROM (SELECT DISTINCT tag, day FROM uses WHERE contains(tag, '#')) AS days JOIN uses USING (tag)
        WHERE uses.day <= days.day
        GROUP BY ALL"""
    estimates = collect_sorted_rows(
        QUERIES["tag_reach_estimate"](spark, data_dirs[tables])
    )
    for estimate, exact in zip(
        estimates, sorted(fetch(data_dirs[tables], sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_author_sketches_stay_compact_and_accurate_at_high_cardinality(spark, tmp_path):
    authors_by_day = {at(days=0): range(40_000), at(days=1): range(20_000, 60_000)}
    posts = [
        {"text": "#a", "author_id": n, "created_at": day}
        for day in authors_by_day
        for n in authors_by_day[day]
    ]
    reach = AuthorReach(spark, tmp_path)
    for overlapping_batch in (posts[:50_000], posts[30_000:]):
        reach.add(messages(spark, *overlapping_batch))
    assert reach.table.read().agg(F.max(length("authors"))).first()[0] < 17_000
    estimates = [n for row in collect_sorted_rows(reach.read()) for n in row[2:]]
    assert estimates == pytest.approx([40_000, 40_000, 40_000, 60_000], rel=0.03)


@parametrize_datasets
def test_watchlist_count_estimates_within_error_bounds(spark, data_dirs, tables):
    exact_counts = get_exact_tag_counts(data_dirs[tables])
    terms = fetch(
        data_dirs[tables],
        "SELECT DISTINCT lower(term) FROM watchlists WHERE contains(term, '#')",
    )
    estimates = collect_sorted_rows(
        QUERIES["watchlist_count_estimates"](spark, data_dirs[tables])
    )
    errors = [estimate - exact_counts[term] for term, estimate in estimates]
    assert [(term,) for term, _ in estimates] == sorted(terms)
    assert min(errors) >= 0
    assert sum(
        error <= math.ceil(exact_counts.total() / 10_000) for error in errors
    ) >= 0.99 * len(errors)


def test_count_min_sketches_with_collisions_merge_and_never_underestimate(
    spark, tmp_path
):
    rng = random.Random(9)
    sketch = CountMinSketch(width=16, depth=3)
    tags, summary = [f"#t{rng.randrange(200)}" for _ in range(1000)], TagUseSummary(
        spark, tmp_path, sketch
    )
    for batch_id in (0, 0, 1):
        summary.add(lines(spark, *tags[batch_id::2]), batch_id)
    assert collect_sorted_rows(summary.table.read()) == collect_sorted_rows(
        sketch.summarise(lines(spark, *tags))
    )
    assert summary.table.read().count() <= 48
    estimates = collect_sorted_rows(summary.estimate(term_list(spark, *tags)))
    assert all(estimate >= tags.count(tag) for tag, estimate in estimates)


def test_sample_per_group_selects_rows_with_smallest_hashes(spark):
    input_df = spark.range(30_000).withColumn(
        "lot", shiftrightunsigned(xxhash64("id"), 1)
    )
    group_col = (
        when(col("id") < 40, "small").when(col("id") < 140, "exact").otherwise("hot")
    )
    sampled_df = sample_per_group(
        input_df,
        lambda df: df.withColumn("group", group_col),
        "group",
        xxhash64("id"),
        100,
    )
    group_hashes = collect_sorted_rows(input_df.select(group_col, "lot"))
    expected = [
        (name, row_hash, size)
        for name, size in [("exact", 100), ("hot", 29_860), ("small", 40)]
        for row_hash in [
            row_hash for row_group, row_hash in group_hashes if row_group == name
        ][:100]
    ]
    assert collect_sorted_rows(sampled_df, "group", "lot", "group_size") == expected


@pytest.mark.parametrize(
    "tables, size, bound",
    [("sample", 2000, 0), ("awkward", 2000, 0), ("sample", 400, 0.07)],
)
def test_sampled_polarity_shares_within_error_bounds(
    spark, data_dirs, tables, size, bound
):
    sql = f"WITH {build_classified_cte('feed_lines')} SELECT topic, polarity FROM classified"
    exact_counts = Counter(fetch(data_dirs[tables], sql))
    reader = TableReader(spark, data_dirs[tables])
    topic_counts = Counter(topic for topic, _ in exact_counts.elements())
    shares = collect_sorted_rows(
        moods.estimate_polarity_shares(
            reader.read("feed_lines"), reader.topic_rules(), reader.vocabulary(), size
        )
    )
    assert len(shares) == 3 * len(topic_counts)
    for topic, polarity, n_lines, n_sampled, share in shares:
        assert (n_lines, n_sampled) == (
            topic_counts[topic],
            min(size, topic_counts[topic]),
        )
        assert abs(share - exact_counts[topic, polarity] / n_lines) <= bound
