"""Language identification using a linear softmax over averaged hashed subword embeddings, with calibrated rejection."""

from __future__ import annotations

import io
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.llm.expressions import uniform, to_utf8_bytes
from windfare.llm.frames import with_computed_columns

UNDETERMINED = "und"

_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
# Subwords are byte n-grams of length 2, 3 and 4; each mask extracts one from a little-endian 32-bit word.
_SUBWORD_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_BYTES_PER_STEP = 1 << 14

_SAMPLED_SUBWORDS = 512
_SUBWORDS_PER_EXAMPLE = 64
_BATCH_SIZE = 16
_MIN_STEPS = 2000
_LEARNING_RATE = 0.3
_HOLDOUT_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.01, 100, 121)


def iter_subword_buckets(data: bytes) -> Iterator[np.ndarray]:
    """Yield the lowercased text's subword hash buckets in bounded chunks, or nothing if it has no letters."""
    text = data.decode(errors="replace")
    if not any(map(str.isalpha, text)):
        return
    normalized = (
        b" "
        + b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
        + b"   "
    )
    windows = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=(1,))
    for start in range(0, len(windows), _BYTES_PER_STEP):
        subwords = windows[start : start + _BYTES_PER_STEP].copy() & _SUBWORD_MASKS
        yield (subwords.ravel() * _HASH_MULTIPLIER) >> (32 - _BUCKET_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fixed-size language classifier with 8 MB of embeddings and 16 weights per language.

    ``calibration_rows`` is the number of holdout texts used to calibrate ``temperature`` and ``threshold``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0
    calibration_rows: int = 0

    def embed(self, data: bytes) -> np.ndarray | None:
        """Return the mean embedding of all of a text's subwords, or ``None`` if it has no letters."""
        total, count = np.zeros(_EMBEDDING_DIM), 0
        for buckets in iter_subword_buckets(data):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return total / count if count else None

    def predict(self, data: bytes) -> tuple[str, float, bool]:
        """Return the most likely language, its calibrated probability, and whether it is rejected as low confidence."""
        hidden = self.embed(data)
        if hidden is None or not self.languages:
            return UNDETERMINED, 0.0, hidden is None
        probabilities = _softmax(hidden @ self.weights / self.temperature)
        best = int(probabilities.argmax())
        return (
            self.languages[best],
            float(probabilities[best]),
            bool(probabilities[best] < self.threshold),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so it can be reused on unlabelled corpora."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        spark.createDataFrame([(buffer.getvalue(),)], "model binary").coalesce(
            1
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        arrays = np.load(io.BytesIO(spark.read.parquet(path).first().model))
        fields = {
            name: value if value.ndim else value.item()
            for name, value in arrays.items()
        }
        return cls(**fields | {"languages": tuple(fields["languages"].tolist())})


def train_language_model(
    docs: DataFrame,
    sample_rows: int = 10_000,
    epochs: int = 5,
    false_rejections: float = 0.002,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang`` from at most ``sample_rows`` documents, with an equal quota per language.

    Rows with a null language or no letters are ignored, and duplicates count once. Sampling is based on
    a hash of the text, and SGD draws from 512 subwords sampled across the whole of each text.

    20% of the texts are held out. At most ``sample_rows`` of them, following the corpus's language distribution, are
    scored in full, as at inference. They calibrate the softmax temperature and then the rejection threshold: the
    ``false_rejections`` quantile of the scores of correct predictions. If the holdout is too small to estimate it, a
    warning is issued and the threshold lies between chance level and the lowest correct score. An empty holdout
    disables confidence-based rejection.
    """
    if not 0 <= false_rejections < 1:
        raise ValueError("false_rejections must be a share from 0 to below 1")
    train_df, holdout_df = _sample_train_holdout(docs, sample_rows, seed)
    langs, subwords = _collect_training_examples(train_df, sample_rows, seed)
    classes, labels = np.unique(langs, return_inverse=True)
    model = LanguageModel(
        tuple(map(str, classes)),
        *_fit_sgd(subwords, labels, len(classes), epochs, seed),
    )
    model = _calibrate_model(
        model, *_collect_embeddings(model, holdout_df, sample_rows), false_rejections
    )
    if 0 < false_rejections * (model.calibration_rows + 1) < 1:
        message = f"{model.calibration_rows} held-back labelled texts cannot calibrate a rate of {false_rejections}"
        warnings.warn(message, stacklevel=2)
    return model


def _sample_train_holdout(
    docs: DataFrame, sample_rows: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Sample training and holdout sets of up to roughly ``sample_rows`` texts each.

    The text with the lowest hash in each language is always in the training set.
    """
    hashed = (
        docs.select("lang", "text")
        .dropna()
        .withColumn("draw", uniform(F.lit(seed), "text"))
    )
    # Duplicates share a hash and are sampled together, so count distinct texts.
    stats_df = hashed.groupBy("lang").agg(
        F.approx_count_distinct("draw", 0.02), F.min("draw")
    )
    stats = stats_df.limit(sample_rows + 1).collect()
    if len(stats) > sample_rows:
        raise ValueError(f"a sample of {sample_rows} rows cannot cover all languages")
    if not stats:
        return hashed, hashed
    quota = sample_rows // len(stats)
    total = sum(count for _, count, _ in stats)
    cutoffs_by_lang = {
        lang: max(min(quota / count, 1 - _HOLDOUT_FRACTION), min_draw)
        for lang, count, min_draw in stats
    }
    train_cutoff = F.create_map(
        *(F.lit(item) for pair in cutoffs_by_lang.items() for item in pair)
    )[F.col("lang")]
    holdout_cutoff = F.greatest(
        train_cutoff, F.lit(1 - min(sample_rows / total, _HOLDOUT_FRACTION))
    )
    return hashed.filter(F.col("draw") <= train_cutoff), hashed.filter(
        F.col("draw") > holdout_cutoff
    )


def _collect_features(
    sample_df: DataFrame, featurize: Callable[[bytes], np.ndarray | None], limit: int
) -> tuple[list[str], bytes]:
    """Collect the languages and packed features of the first ``limit`` distinct texts with non-null features."""

    def pack_features(data: bytes) -> tuple[bytes | None]:
        features = featurize(data)
        return (None if features is None else features.tobytes(),)

    examples = (
        with_computed_columns(
            sample_df, pack_features, [to_utf8_bytes("text")], "features binary"
        )
        .drop("text")
        .dropna()
        .distinct()
    )
    rows = examples.orderBy("draw", "lang").limit(limit).collect()
    return [row.lang for row in rows], b"".join(row.features for row in rows)


def _collect_training_examples(
    sample_df: DataFrame, limit: int, seed: int
) -> tuple[list[str], np.ndarray]:
    def sample_subwords(data: bytes) -> np.ndarray | None:
        chunks = list(iter_subword_buckets(data))
        rng = np.random.default_rng([seed, len(data)])
        return rng.choice(np.concatenate(chunks), _SAMPLED_SUBWORDS) if chunks else None

    langs, subwords = _collect_features(sample_df, sample_subwords, limit)
    return langs, np.frombuffer(subwords, np.uint32).reshape(-1, _SAMPLED_SUBWORDS)


def _collect_embeddings(
    model: LanguageModel, sample_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    broadcast_model = sample_df.sparkSession.sparkContext.broadcast(model)
    known_lang_df = sample_df.filter(F.col("lang").isin(list(model.languages)))
    langs, hidden = _collect_features(
        known_lang_df, lambda data: broadcast_model.value.embed(data), limit
    )
    return np.frombuffer(hidden).reshape(-1, _EMBEDDING_DIM), np.array(
        [model.languages.index(lang) for lang in langs]
    )


def _fit_sgd(
    subwords: np.ndarray, labels: np.ndarray, num_classes: int, epochs: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with mini-batch SGD. Each step subsamples the subwords to simulate short texts."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(size=(_EMBEDDING_DIM, num_classes)).astype(np.float32)
    num_steps = (
        max(_MIN_STEPS, epochs * len(labels) // _BATCH_SIZE) if len(labels) else 0
    )
    for step in range(num_steps):
        learning_rate = _LEARNING_RATE * (1 - step / num_steps)
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        buckets = subwords[
            batch_indices[:, None],
            rng.integers(_SAMPLED_SUBWORDS, size=(_BATCH_SIZE, _SUBWORDS_PER_EXAMPLE)),
        ]
        hidden = embeddings[buckets].mean(axis=1)
        errors = _softmax(hidden @ weights)
        errors[np.arange(_BATCH_SIZE), labels[batch_indices]] -= 1
        subword_updates = np.repeat(
            errors @ weights.T * (learning_rate / _SUBWORDS_PER_EXAMPLE),
            _SUBWORDS_PER_EXAMPLE,
            axis=0,
        )
        flat_indices = buckets.reshape(-1, 1).astype(
            np.intp
        ) * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        np.subtract.at(
            embeddings.ravel(), flat_indices.ravel(), subword_updates.ravel()
        )
        weights -= learning_rate / _BATCH_SIZE * hidden.T @ errors
    return embeddings, weights


def _calibrate_model(
    model: LanguageModel,
    hidden: np.ndarray,
    labels: np.ndarray,
    false_rejections: float,
) -> LanguageModel:
    if not len(labels):
        return model
    logits = hidden @ model.weights
    num_examples, num_classes = logits.shape
    # Label smoothing keeps the temperature from collapsing when every prediction is correct.
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )
    losses = [
        -(targets * np.log(_softmax(logits / value) + 1e-300)).sum()
        for value in _TEMPERATURES
    ]
    temperature = float(_TEMPERATURES[np.argmin(losses)])
    correct_scores = _softmax(logits / temperature).max(axis=1)[
        logits.argmax(axis=1) == labels
    ]
    # A new correct prediction scores below the k-th lowest of n with probability k / (n + 1), and never below chance level.
    threshold = np.interp(
        false_rejections * (len(correct_scores) + 1),
        range(len(correct_scores) + 1),
        [1 / num_classes, *np.sort(correct_scores)],
    )
    return replace(
        model,
        temperature=temperature,
        threshold=float(threshold),
        calibration_rows=num_examples,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability) and ``rejected``, replacing existing columns with those names.

    Each row is classified from its full ``text`` alone, without a shuffle. A text that is null or has no
    letters gets ``und`` with score 0 and is rejected; other texts keep their top prediction even when rejected.
    Ties are broken alphabetically by language. A model trained on no data predicts ``und`` for
    every text and rejects only those with no letters. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction_schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(
        docs,
        lambda data: broadcast_model.value.predict(data),
        [to_utf8_bytes("text")],
        prediction_schema,
    )
