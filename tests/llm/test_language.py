from __future__ import annotations

import math
import re
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from windfare.llm import language, queries

SYLLABLES = {
    "north": "sk ør ve hj ul",
    "south": "ci ón ll ta ma",
    "east": "жа ко ви ль ты",
}
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

pytestmark = pytest.mark.filterwarnings("ignore:.*cannot calibrate")


def create_labelled_df(spark, num_rows: int = 600):
    labels = list(SYLLABLES)
    return spark.createDataFrame(
        [
            (n, generate_text(n, 30, SYLLABLES[labels[n % 3]]), labels[n % 3])
            for n in range(num_rows)
        ],
        DOCUMENTS_SCHEMA,
    )


def test_held_out_accuracy_and_calibration(spark, medium_tables):
    docs = queries.read_table(spark, medium_tables, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.predicted_languages(spark, medium_tables)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    accuracy = sum(row.lang == row.lang_pred for row in rows) / len(rows)
    assert len(rows) > 150 and accuracy >= 0.98
    assert abs(sum(row.score for row in rows) / len(rows) - accuracy) < 0.05
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)


def test_predict_uses_full_text_and_rejects_low_confidence(spark):
    model = language.train_language_model(create_labelled_df(spark))
    north_text, south_text = (
        generate_text(1, 20_000, SYLLABLES[label]) for label in ("north", "south")
    )
    assert model.predict(f"{north_text[:20_000]} {south_text}".upper().encode())[
        ::2
    ] == ("south", False)
    assert model.predict("これは未知の言語です".encode())[2]
    retrained_model = language.train_language_model(
        create_labelled_df(spark)
        .union(create_labelled_df(spark).filter("doc_id % 2 = 0"))
        .repartition(7)
    )
    assert retrained_model.predict(north_text.encode()) == model.predict(
        north_text.encode()
    )


def brute_force_predict(model: language.LanguageModel, text: str) -> tuple[str, float]:
    padded = (
        b" "
        + b" ".join(re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()))
        + b"   "
    )
    subwords = [
        padded[i : i + size] for i in range(len(padded) - 3) for size in (2, 3, 4)
    ]
    embeddings = [
        model.embeddings[
            int.from_bytes(subword, "little") * 0x9E3779B1 % 2**32 >> 15
        ].tolist()
        for subword in subwords
    ]
    hidden = [math.fsum(column) / len(embeddings) for column in zip(*embeddings)]
    exp_logits = [
        math.exp(math.sumprod(hidden, column) / model.temperature)
        for column in model.weights.T.tolist()
    ]
    return model.languages[exp_logits.index(max(exp_logits))], max(exp_logits) / sum(
        exp_logits
    )


def test_saved_model_matches_reference_and_breaks_ties_by_language_order(
    spark, small_tables, tmp_path
):
    docs = queries.read_table(spark, small_tables, "documents")
    model = language.train_language_model(docs)
    model.save(spark, str(tmp_path / "model"))
    for row in language.identify_languages(
        docs, language.LanguageModel.load(spark, str(tmp_path / "model"))
    ).collect():
        expected_label, expected_score = brute_force_predict(model, row.text)
        assert (row.lang_pred, row.score) == (
            expected_label,
            pytest.approx(expected_score, abs=1e-4),
        )
        assert row.rejected == (row.score < model.threshold)
    assert replace(model, weights=np.zeros_like(model.weights)).predict(b"word")[
        :2
    ] == ("de", 0.25)


@pytest.mark.parametrize(
    ("rate", "least", "most"), [(0.002, 0, 0.006), (0.05, 0.03, 0.07)]
)
def test_false_rejection_rate_matches_target(spark, large_tables, rate, least, most):
    docs = queries.read_table(spark, large_tables, "documents")
    model = language.train_language_model(
        docs.filter("hash(doc_id) % 3 <> 0"), false_rejections=rate
    )
    correct_df = language.identify_languages(
        docs.filter("hash(doc_id) % 3 = 0"), model
    ).filter("lang = lang_pred")
    assert least < correct_df.selectExpr("avg(int(rejected))").first()[0] < most


def test_warns_on_insufficient_calibration_data(spark):
    with pytest.warns(UserWarning, match="0 held-back"):
        model = language.train_language_model(create_labelled_df(spark, 3))
    assert (set(model.languages), model.calibration_rows, model.threshold) == (
        set(SYLLABLES),
        0,
        0,
    )


def test_sample_size_is_bounded_when_most_rows_are_duplicates(spark):
    duplicates_df = spark.range(3000).selectExpr(
        "id", "'skør hjul ve' AS text", "'north'"
    )
    train_df, _ = language._sample_train_holdout(
        create_labelled_df(spark).union(duplicates_df), 90, 0
    )
    labels, subwords = language._collect_training_examples(train_df, 90, 0)
    assert len(labels) == len(subwords) <= 90 and set(labels) == set(SYLLABLES)


def test_identify_languages_handles_edge_cases(spark):
    edge_cases_df = spark.createDataFrame(
        [(None, text, lang) for text in EDGE_CASE_TEXTS for lang in (None, "north")],
        DOCUMENTS_SCHEMA,
    )
    model = language.train_language_model(
        create_labelled_df(spark, 30).union(edge_cases_df)
    )
    for row in language.identify_languages(
        with_conflicting_columns(edge_cases_df, "score"), model
    ).collect():
        if row.text in ("é", "word"):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)
    untrained_model = language.train_language_model(edge_cases_df.limit(0))
    assert {
        row.lang_pred
        for row in language.identify_languages(edge_cases_df, untrained_model).collect()
    } == {"und"}
    assert language.identify_languages(edge_cases_df.limit(0), model).count() == 0
