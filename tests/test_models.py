"""Tests for the ML models, evaluated on held-out rows or synthetic data with known structure."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import signum

from hashpulse.models import classifiers, forecast, lexicon, tag_meanings, themes
from hashpulse.plans import learning
from hashpulse.plans.common_sql import CLEANED_LINE, build_topics_cte
from tests.helpers import (
    assert_matches_sql,
    at,
    fetch,
    create_df,
    lines,
    messages,
    collect_sorted_rows,
    topic_rules,
)

DAY = 86_400
WORDS_BY_TOPIC = {
    "sea": "mast rope sail harbour wave anchor deck tide".split(),
    "food": "oven flour butter spice bake dough whisk salt".split(),
    "sky": "comet orbit lens nebula moon eclipse star dusk".split(),
}


def generate_tagged_texts(tag_counts_by_topic, seed=10):
    """Generate single-tag texts that mix topic-specific words with words common to all topics."""
    rng = random.Random(seed)
    return [
        " ".join(
            [
                *rng.sample(WORDS_BY_TOPIC[topic], 4),
                *rng.sample(["the", "and", "today", "nice"], 2),
                tag,
            ]
        )
        for topic, tag_counts in tag_counts_by_topic.items()
        for tag, count in tag_counts.items()
        for _ in range(count)
    ]


def compute_accuracy(pairs):
    return sum(actual == predicted for actual, predicted in pairs) / len(pairs)


def test_polarity_model_beats_majority_baseline_on_holdout(spark, sample_dir):
    predictions = collect_sorted_rows(learning.polarity_classifier(spark, sample_dir))
    holdout_rows = fetch(
        sample_dir,
        "SELECT rating_id, label FROM rated_lines WHERE holdout ORDER BY rating_id",
    )
    assert [row[:2] for row in predictions] == holdout_rows
    eval_pairs = [
        (label, predicted)
        for _, label, predicted, _ in predictions
        if label not in (None, "unsure")
    ]
    baseline_accuracy = max(Counter(label for label, _ in eval_pairs).values()) / len(
        eval_pairs
    )
    assert compute_accuracy(eval_pairs) >= baseline_accuracy + 0.25
    assert all(1 / 3 <= confidence <= 1 for *_, confidence in predictions)


def test_polarity_training_excludes_holdout_ratings(spark, tmp_path):
    train_rows = [
        ("fine day", "positive"),
        ("awful day", "negative"),
        (None, "neutral"),
        ("awful", "unsure"),
    ] * 30
    holdout_rows = [("fine day", "negative")] * 200 + [
        ("FINE Day", None),
        (None, "positive"),
        ("", "unsure"),
    ]
    ratings = [
        (n, *rating, n >= len(train_rows))
        for n, rating in enumerate(train_rows + holdout_rows)
    ]
    predictions = classifiers.predict_held_out_polarity(
        create_df(spark, "rated_lines", ratings), str(tmp_path / "model")
    )
    assert [row[2] for row in collect_sorted_rows(predictions)] == [
        "positive"
    ] * 201 + ["neutral"] * 2
    assert collect_sorted_rows(classifiers.read_metrics(spark, tmp_path / "model")) == [
        (90, 201, 0.0, pytest.approx(200 / 201))
    ]


@pytest.mark.parametrize(
    "labels", [[], ["negative"], ["negative", "negative", "positive"]]
)
def test_polarity_model_handles_empty_or_tiny_training_set(spark, tmp_path, labels):
    ratings = [(n, None, label, False) for n, label in enumerate(labels)] + [
        (9, "word", None, True)
    ]
    predictions = classifiers.predict_held_out_polarity(
        create_df(spark, "rated_lines", ratings), str(tmp_path / "model")
    )
    assert collect_sorted_rows(predictions, "rating_id", "predicted") == [
        (9, "negative" if labels else "neutral")
    ]


def test_topic_model_beats_majority_baseline_on_last_day(spark, sample_dir):
    eval_pairs = collect_sorted_rows(
        learning.topic_classifier(spark, sample_dir).dropna(), "rule_topic", "predicted"
    )
    baseline_accuracy = max(Counter(topic for topic, _ in eval_pairs).values()) / len(
        eval_pairs
    )
    assert compute_accuracy(eval_pairs) >= baseline_accuracy + 0.2


def test_every_line_with_features_is_used_for_training_or_prediction(
    spark, awkward_dir
):
    sql = f"""
        WITH {build_topics_cte("feed_lines")},
        untagged AS (
            SELECT line_id, received_at,
                   array_to_string(list_filter(string_split(line, ' '), lambda p: NOT contains(p, '#')), ' ') AS line
            FROM feed_lines
        )
        SELECT line_id, topic AS rule_topic FROM untagged LEFT JOIN line_topics USING (line_id)
        WHERE {CLEANED_LINE} != ''
            AND (topic IS NULL OR received_at::DATE = (SELECT max(received_at)::DATE FROM feed_lines))"""
    assert_matches_sql(
        learning.topic_classifier(spark, awkward_dir).select("line_id", "rule_topic"),
        awkward_dir,
        sql,
    )


def test_topic_model_excludes_hashtags_from_features(spark, tmp_path):
    rules = topic_rules(spark, (1, "Sea", "#sea"), (2, "Food", "#food"))
    extra_lines = [(DAY, "dough and flour #sea"), "rope on deck", "#sea", None, "!!"]
    df = lines(
        spark,
        *extra_lines,
        *generate_tagged_texts({"sea": {"#sea": 20}, "food": {"#food": 20}}),
    )
    predictions = classifiers.predict_topics(df, rules, str(tmp_path / "model"))
    assert collect_sorted_rows(predictions, "line_id", "rule_topic", "predicted") == [
        (0, "Sea", "Food"),
        (1, None, "Sea"),
    ]
    assert collect_sorted_rows(
        classifiers.read_metrics(spark, tmp_path / "model"), "judged_rows", "accuracy"
    ) == [(1, 0.0)]
    untrained_predictions = classifiers.predict_topics(
        lines(spark, "rope #sea"), rules, str(tmp_path / "none")
    )
    assert collect_sorted_rows(untrained_predictions) == [(0, "Sea", None, None)]


def test_learned_valence_signs_match_known_valences(spark, sample_dir):
    strong_terms_df = learning.learned_lexicon(spark, sample_dir).filter(
        F.abs("known_valence") >= 1.5
    )
    signs = collect_sorted_rows(
        strong_terms_df.select(signum("known_valence"), signum("valence"))
    )
    assert len(signs) >= 20
    assert compute_accuracy(signs) >= 0.9


def test_learned_terms_require_min_support_from_valid_training_ratings(spark):
    train_rows = (
        [("Lit lit a", "positive", False)] * 10
        + [("mid", "negative", False)] * 9
        + [(None, "neutral", False)]
    )
    ignored_rows = [
        ("mid lit", "negative", True),
        ("mid lit", "unsure", False),
        ("mid", None, False),
    ] * 20
    ratings_df = create_df(
        spark,
        "rated_lines",
        [(n, *rating) for n, rating in enumerate(train_rows + ignored_rows)],
    )
    ((term, support, valence),) = collect_sorted_rows(
        lexicon.learn_valences(ratings_df)
    )
    assert (term, support) == ("lit", 10)
    assert 0 < valence <= 4


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_forecast_error_is_comparable_to_hourly_mean_baseline(spark, data_dirs, tables):
    date_range_sql = (
        "SELECT min(received_at::DATE), max(received_at::DATE) FROM feed_lines"
    )
    ((first_day, last_day),) = fetch(data_dirs[tables], date_range_sql)
    sql = f"WITH {build_topics_cte('feed_lines')} SELECT topic, received_at FROM feed_lines JOIN line_topics USING (line_id)"
    counts = defaultdict(Counter)
    for topic, received_at in fetch(data_dirs[tables], sql):
        counts["actual" if received_at.date() == last_day else "past"][
            topic, received_at.hour
        ] += 1

    rows = collect_sorted_rows(learning.topic_volume_forecast(spark, data_dirs[tables]))
    assert len(rows) == 24 * len({topic for topic, _ in counts["past"]})
    assert all(
        actual == counts["actual"][topic, hour.hour] for topic, hour, actual, _ in rows
    )
    means = [
        counts["past"][topic, hour.hour] / (last_day - first_day).days
        for topic, hour, *_ in rows
    ]
    baseline_error = sum(abs(row[2] - mean) for row, mean in zip(rows, means))
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in rows)
        <= 1.1 * baseline_error
    )


def test_forecast_excludes_target_day_from_training(spark):
    rules = topic_rules(spark, (1, "A", "#a"), (2, "B", "#b"))
    df = lines(
        spark, (0, "#a"), (DAY, "#a"), *[(2 * DAY + 3600, "#a")] * 9, (2 * DAY, "#b")
    )
    nonzero_df = forecast.forecast_last_day(df, rules).filter(
        "actual > 0 OR forecast > 0"
    )
    assert collect_sorted_rows(nonzero_df) == [
        ("A", at(days=2), 0, 1.0),
        ("A", at(days=2, hours=1), 9, 0.0),
    ]


def test_forecast_is_exact_for_fixed_daily_seasonality_per_topic(spark):
    rules = topic_rules(spark, (1, "Early", "#early"), (2, "Late", "#late"))
    daily_events = [(6 * 3600, "#early")] * 8 + [(22 * 3600, "#late")] * 5
    df = lines(
        spark,
        *(
            (day * DAY + seconds, text)
            for day in range(4)
            for seconds, text in daily_events
        ),
    )
    assert (
        forecast.forecast_last_day(df, rules)
        .filter("abs(actual - forecast) > 1e-9")
        .collect()
        == []
    )


def test_merges_tags_with_similar_context_without_cooccurrence(spark):
    tags = {
        "sea": {"#sailing": 60, "#Boats": 25},
        "food": {"#baking": 50, "#bread": 20},
        "sky": {"#stars": 40},
    }
    merges_df = tag_meanings.similar_tags(
        messages(
            spark, *generate_tagged_texts(tags), {"text": None}, "#", *["#bare"] * 9
        )
    )
    assert collect_sorted_rows(merges_df, "tag", "merge_into") == [
        ("#boats", "#sailing"),
        ("#bread", "#baking"),
    ]


def test_bot_account_does_not_make_unrelated_tags_similar(spark):
    organic_texts = generate_tagged_texts(
        {"sea": {"#sailing": 400}, "food": {"#baking": 300}, "sky": {"#stars": 4000}}
    )
    spam_texts = (
        f"best offer buy now code{n} {tag}"
        for n in range(900)
        for tag in ("#sailing", "#baking")
    )
    bot_messages = [{"author_id": 1, "text": text} for text in spam_texts]
    assert (
        tag_meanings.similar_tags(
            messages(spark, *organic_texts, *bot_messages)
        ).collect()
        == []
    )


def test_merges_rare_synonyms_but_not_related_tags_regardless_of_duplicates(spark):
    rng = random.Random(12)
    words_by_tag = {
        "#knots": "bowline hitch splice cleat loop".split(),
        "#race": "buoy lap start finish horn".split(),
    }
    words_by_tag |= {"#ropework": words_by_tag["#knots"], "#sailing": [], "#boats": []}
    texts = generate_tagged_texts({"food": {"#baking": 300}, "sky": {"#stars": 300}})
    for tag, count in {
        "#sailing": 200,
        "#boats": 100,
        "#race": 60,
        "#knots": 14,
        "#ropework": 9,
    }.items():
        for _ in range(count):
            words = rng.sample(WORDS_BY_TOPIC["sea"], 3) + rng.sample(
                words_by_tag[tag], min(3, len(words_by_tag[tag]))
            )
            texts.append(
                " ".join([*words, tag, rng.choice(["#sailing", "#boats", "", "", ""])])
            )
    baseline, with_duplicates = (
        collect_sorted_rows(tag_meanings.similar_tags(messages(spark, *texts * copies)))
        for copies in (1, 20)
    )
    assert [(tag, merge_into) for tag, _, merge_into, _ in baseline] == [
        ("#ropework", "#knots")
    ]
    assert with_duplicates == baseline


def test_themes_are_found_with_or_without_hashtags_and_account_for_every_line(spark):
    rng = random.Random(13)
    rare_words = "rook pawn gambit bishop endgame knight".split()
    texts = generate_tagged_texts(
        {
            "sea": {"#sailing": 900, "#boats": 400},
            "food": {"": 1200},
            "sky": {"#stars": 40},
        }
    )
    texts += [" ".join(rng.sample(rare_words, 4)) for _ in range(15)]
    df, rules = lines(spark, *texts, None, "", "#"), topic_rules(
        spark, (1, "Sky", "#stars")
    )
    unassigned, rare, food, sea = collect_sorted_rows(
        themes.discover_themes(df, rules, shown=5), "n_lines", "hashtags", "words"
    )
    assert [unassigned[:2], rare[:2], food[:2], sea[:2]] == [
        (3, []),
        (15, []),
        (1200, []),
        (1300, ["#sailing", "#boats"]),
    ]
    for theme, words in [
        (rare, rare_words),
        (food, WORDS_BY_TOPIC["food"]),
        (sea, WORDS_BY_TOPIC["sea"]),
    ]:
        assert len(set(theme[2]) & set(words)) == 5


def test_cooccurrence_graph_keeps_all_significant_edges_per_word(spark):
    pairs = [["hub", f"spoke{n}"] for n in range(20)] + [
        [f"left{n}", f"right{n}"] for n in range(20)
    ]
    edges_df = themes._build_cooccurrence_edges(
        create_df(spark, "words array<string>", [(pair,) for pair in pairs] * 5)
    )
    assert {row.other for row in edges_df.filter("word = 'hub'").collect()} == {
        f"spoke{n}" for n in range(20)
    }


def get_theme_labels(spark, edges):
    symmetric_edges = [
        (*endpoints, weight, 1.0)
        for src, dst, weight in edges
        for endpoints in [(src, dst), (dst, src)]
    ]
    communities_df = themes._detect_communities(
        create_df(
            spark,
            "word string, other string, weight bigint, uses double",
            symmetric_edges,
        )
    )
    return [label for _, label in collect_sorted_rows(communities_df, "word", "label")]


def test_label_propagates_to_end_of_long_chain(spark):
    assert (
        get_theme_labels(spark, [(f"w{n}", f"w{n + 1}", n + 1) for n in range(9)])
        == ["w9"] * 10
    )


def test_label_propagation_converges_on_bipartite_graph(spark):
    labels = get_theme_labels(
        spark, [(src, dst, 1) for src in "aceg" for dst in "bdfh"]
    )
    assert len(labels) == 8
    for index, label in enumerate(labels):
        votes = [label, *labels[1 - index % 2 :: 2]]
        assert votes.count(label) == max(map(votes.count, votes))
