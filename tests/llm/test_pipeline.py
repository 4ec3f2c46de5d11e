from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_language import SYLLABLES, create_labelled_df
from windfare.llm import bpe, language, mixing
from windfare.llm.frames import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

pytestmark = pytest.mark.filterwarnings("ignore:.*cannot calibrate")


def collect_stage_outputs(spark, docs_df) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        assert docs_df.columns == input_columns or name == "byte_bpe"
        results.append(docs_df.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(900, 90)
    texts = {n: generate_text(n, 200) for n in range(40)}
    texts |= {
        40: None,
        41: "",
        42: "12 %",
        43: texts[1],
        44: replace_random_words(texts[2], 2, 0),
        45: generate_text(901, 30_000),
    }
    texts |= {
        46: f"{generate_text(46, 150)}|{passage}|",
        47: f"{generate_text(47, 150)}#{passage}#",
        48: passage,
        None: generate_text(49, 50),
    }
    rows = [
        (
            n,
            text,
            None if n == 3 else "xx",
            "web" if n and n % 4 else None,
            len(text or ""),
        )
        for n, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[5]], DOCUMENTS_SCHEMA),
        "score",
        "kept",
        "copy",
        "hidden",
        "rejected",
    )
    language_filtered, deduplicated, trimmed, mixed, encoded = collect_stage_outputs(
        spark, docs_df
    )

    assert {row.doc_id for row in language_filtered} == set(texts) - {40, 41, 42}
    assert {row.doc_id for row in deduplicated} == set(texts) - {
        40,
        41,
        42,
        43,
        44,
    } and len(deduplicated) == len(texts) - 5
    expected_texts = {
        n: text for n, text in texts.items() if n not in (40, 41, 42, 43, 44, 48)
    } | {47: f"{generate_text(47, 150)}##"}
    assert {row.doc_id: row.text for row in trimmed} == expected_texts
    assert all(
        row.n_chars == len(row.text) and row.score == row.kept == "extra"
        for row in trimmed
    )
    assert set(mixed) < set(trimmed) and len(set(mixed)) < len(mixed)
    decode = bpe.Tokenizer.from_file().decode
    assert sorted(decode(row.token_ids).decode() for row in encoded) == sorted(
        row.text for row in mixed
    )


def test_removes_repeated_passage_of_short_words_but_keeps_shared_line(spark):
    passage = generate_text(1, 51, "a e i o u")
    line = generate_text(2, 30)
    texts = [
        f"{generate_text(3, 99)}|{passage}|{line}|",
        f"{generate_text(4, 99)}#{passage}#{line}#",
    ]
    docs_df = spark.createDataFrame(
        [(n, text, "xx", "web", len(text)) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    rows = sorted(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, "unused").collect()
    )
    assert [row.text for row in rows] == [texts[0], f"{generate_text(4, 99)}##{line}#"]


def test_unlabelled_documents_are_filtered_by_language_only_when_model_is_provided(
    spark,
):
    texts = [generate_text(1, 30, SYLLABLES["north"]), "これは未知の言語です", "12 %"]
    docs_df = spark.createDataFrame(
        [(n, text, None, "web", len(text)) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    model = language.train_language_model(create_labelled_df(spark))
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, docs_df, "unused", model
        ).collect()
    ] == [0]
    with pytest.warns(UserWarning, match="cannot calibrate"):
        assert [
            row.doc_id
            for row in corpus_pipeline.keep_known_languages(
                spark, docs_df, "unused"
            ).collect()
        ] == [0, 1]


def test_downstream_stages_handle_null_and_empty_texts_independently(spark):
    rows = [(n, text, None, None, None) for n, text in enumerate([None, "", " "] * 10)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "position",
        "component_id",
        "n_removed",
        "shuffle_key",
    )
    deduplicated, trimmed, mixed, encoded = (
        stage(spark, docs_df, "unused").collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert sorted(deduplicated) == sorted(trimmed) == docs_df.collect()
    assert set(mixed) <= set(trimmed) and {row.text for row in mixed} == {None, "", " "}
    assert [(row.position, row.n_tokens) for row in encoded] == list(
        enumerate([0, 0, 1] * 10)
    )


def test_positions_preserve_shuffle_order_across_files(spark, hints_only):
    docs_df = spark.createDataFrame(
        [(n, generate_text(n, n % 40), "xx", "web", 0) for n in range(300)],
        DOCUMENTS_SCHEMA,
    )
    mixed_df = materialize(
        corpus_pipeline.mix_sources(spark, docs_df, "unused"), "mixed"
    )
    encoded = (
        corpus_pipeline.encode_tokens(spark, mixed_df, "unused")
        .select("position", "doc_id")
        .collect()
    )
    assert len(mixed_df.inputFiles()) > 1
    assert sorted(map(tuple, encoded)) == list(
        enumerate(row.doc_id for row in mixing.mix_sources(docs_df).collect())
    )


def test_empty_input_produces_empty_output(spark):
    assert (
        collect_stage_outputs(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA))
        == [[]] * 5
    )


def test_pipeline_end_to_end(spark, small_tables):
    tokens_df = corpus_pipeline.run_pipeline(spark, small_tables)
    assert (
        120 < tokens_df.count() < 260
        and tokens_df.filter(
            "n_tokens = 0 OR length(token_ids) <> 4 * n_tokens"
        ).isEmpty()
    )
