"""Corpus preprocessing pipeline: language filtering, document and passage deduplication, source mixing, tokenization.

Each stage takes a session, the previous stage's output and the input table directory. All but the last
preserve the input columns. Every result is materialized to shared storage before the next stage reads it,
so losing an executor recomputes at most part of one stage.

In every stage, texts are never truncated, extra columns pass through regardless of their names, and
empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.llm import bpe, jaccard, language, mixing, repeats
from windfare.llm.frames import applied_to, materialize, with_row_index
from windfare.llm.queries import read_table


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Drop documents rejected by the language model: null text, no letters or a low-confidence prediction.

    If ``model`` is not given, train one on these documents' labels. If there are no labels, warn
    and keep every document that contains a letter.
    """
    model = model or language.train_language_model(docs)
    return applied_to(
        docs, lambda df: language.identify_languages(df, model).filter("NOT rejected")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard similarity of at least 0.8 on five-word shingles).

    Documents with no words or a null id never match and are kept. Rows with the same id and text are deduplicated.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of over 50 words or of 400 bytes; drop documents reduced to whitespace.

    Documents without duplicate passages are unchanged, even if their text is null or empty.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        has_removals = F.col("n_removed") > 0
        deduped_text = F.col("kept").cast("string")
        remaining_df = repeats.remove_repeats(df, min_words=51).filter(
            ~has_removals | deduped_text.rlike(r"\S")
        )
        new_values = {"text": deduped_text, "n_chars": F.length(deduped_text)}
        updates = {
            name: F.when(has_removals, value).otherwise(F.col(name))
            for name, value in new_values.items()
        }
        return remaining_df.withColumns(updates)

    return applied_to(docs, deduplicate_passages, ["doc_id", "text", "n_chars"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Ids may repeat.

    A null source is treated as its own source. Null and empty texts are included and count as one byte.
    """
    return applied_to(docs, mixing.mix_sources, ["doc_id", "text", "source"])


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and ``n_tokens``; null and empty texts have no tokens.

    ``position`` is the row's index in the shuffled mix; read the result in that order. The three new columns
    overwrite any existing columns with the same names.
    """
    return bpe.encode(with_row_index(docs), bpe.Tokenizer.from_file()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, model: language.LanguageModel | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Labels are not needed if ``model`` is given."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in (
        dict(STAGES) | {"language_id": partial(keep_known_languages, model=model)}
    ).items():
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
