"""Each pipeline stage is applied to the previous stage's output. The corpus, including its junk, is synthetic."""

import random
from collections import Counter

import corpus_pipeline
from hashpulse.session import materialize
from tests.helpers import create_df
from tests.llm.corpus import generate_prose, with_conflicting_columns

DOCUMENT_METADATA_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(15)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 20_000)
    texts = dict(enumerate(generate_prose(rng, 90) for _ in range(200)))
    texts |= {200: f"{passage}\nOwn end.", 201: f"Own start.\n{passage}", 202: texts[0]}
    texts |= {203: long_text, 204: f"{long_text} More."}
    junk_texts = {
        n: generate_prose(rng, 90).upper().replace(" ", "### ") for n in range(300, 340)
    } | {340: None, 341: ""}
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], len(text or ""))
        for n, text in (texts | junk_texts).items()
    ]
    input_df = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENT_METADATA_SCHEMA,
            [*rows, rows[1], (None, generate_prose(rng, 90), None, None, None)],
        )
    )

    outputs = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))
    assert all(df.dtypes == input_df.dtypes for df in outputs[:-1])
    filtered, trimmed, deduplicated, mixed, packed = (
        df.collect() for df in outputs[1:]
    )

    assert {row.doc_id for row in filtered} == {*texts, None}
    assert {row.doc_id: row.text for row in trimmed if row.doc_id in (201, 202)} == {
        201: "Own start."
    }
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert {row.doc_id for row in deduplicated} == {*texts, None} - {202, 204}
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(copy_counts) <= {row.doc_id for row in deduplicated} and len(
        mixed
    ) > len(deduplicated)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    create_df(spark, DOCUMENT_METADATA_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
