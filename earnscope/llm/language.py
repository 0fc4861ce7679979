"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword, and one logistic classifier over hashed byte n-grams predicts
each bit (Dietterich and Bakiri, 1995). Decoding picks the codeword with the lowest loss, weighting
each bit by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2010), so a few
wrong bits are tolerated. A prediction is ambiguous if the runner-up is close, as in mixed-language
text, or if many of the n-grams were not seen in training, as in an unknown script.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.llm.rows import PIECE_BYTES, quoted_col, split_text, unique_column_name
from earnscope.operators.summaries import to_numpy_arrays, collect_summaries
from earnscope.workspace import checkpoint, release, ship_package

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 4_000
MIN_MARGIN = 0.2
# For monolingual text, all wrong codewords have similar losses. The runner-up's loss gap must be at
# least this fraction of the worst codeword's, or the text is treated as mixed.
MIN_RELATIVE_LEAD = 0.3
# Below this length, the relative loss gap is mostly noise.
MIN_MIXED_LANGUAGE_BYTES = 200
# Maximum fraction of a text's n-grams that may be unseen in training.
MAX_UNSEEN_RATIO = 0.35
# One in SET_ASIDE_ONE_IN texts is held out to measure per-bit accuracy on excerpts of a word or two.
SET_ASIDE_ONE_IN = 8
EXCERPTS = 8
EXCERPT_BYTES = 12
# A label column with higher cardinality is assumed not to contain languages.
MAX_LANGUAGES = 2_000
ROWS_PER_TASK = 2_000
MIN_STEPS = 3_000
LEARNING_RATE = 2.0
BUCKET_BITS = 17
SEED = 1

_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, ambiguous boolean"
# Maps ASCII digits, punctuation and control characters to spaces.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Keep the first one to four bytes of a little-endian word.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguagePrediction(NamedTuple):
    """The predicted language, its probability and its margin over the runner-up."""

    lang_pred: str
    score: float
    margin: float
    ambiguous: bool


@dataclass(frozen=True)
class LanguageModel:
    """Codewords and per-bit classifiers. Model size depends only on the number of languages."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    classifiers: np.ndarray
    loss_weights: np.ndarray

    def decode(
        self,
        logits: np.ndarray,
        min_margin: float = MIN_MARGIN,
        may_be_mixed: bool = False,
    ) -> LanguagePrediction:
        """Decode per-bit logits into a language prediction."""
        losses = (self.loss_weights * np.logaddexp(0, -self.codewords * logits)).sum(
            axis=1
        )
        min_loss, *other_losses = sorted(losses.tolist())
        loss_gaps = [loss - min_loss for loss in other_losses] or [math.inf]
        score = 1 / (1 + sum(math.exp(-gap) for gap in loss_gaps))
        margin = score * (1 - math.exp(-loss_gaps[0]))
        is_mixed = may_be_mixed and loss_gaps[0] < MIN_RELATIVE_LEAD * loss_gaps[-1]
        return LanguagePrediction(
            self.languages[losses.argmin()],
            score,
            margin,
            margin < min_margin or is_mixed,
        )

    def guess(
        self, text: bytes | None, min_margin: float = MIN_MARGIN
    ) -> LanguagePrediction:
        """Predict the language of a full text, or undetermined for ``None`` or an empty model."""
        if text is None or not self.languages:
            return LanguagePrediction(UNDETERMINED, 0.0, 0.0, True)
        buckets, values = _extract_features(normalized := _normalize_text(text))
        weights = self.classifiers.take(buckets, axis=0)
        prediction = self.decode(
            values @ weights, min_margin, len(normalized) >= MIN_MIXED_LANGUAGE_BYTES
        )
        unseen = values[weights[:, 0] == 0]
        return (
            prediction._replace(ambiguous=True)
            if unseen @ unseen > MAX_UNSEEN_RATIO
            else prediction
        )


def codewords(n_languages: int) -> np.ndarray:
    """Build the +1/-1 code matrix: exhaustive for up to six languages, else the best random code."""
    if n_languages <= 6:
        splits = np.arange(1, max(2, 2**n_languages // 2))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(SEED)
    balanced_code = np.resize([1, -1], n_languages)[:, None].repeat(
        10 * n_languages.bit_length(), axis=1
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(
        candidates, key=lambda code: np.triu(code @ code.T.astype(float), 1).max()
    )


def fit_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE,
) -> LanguageModel:
    """Train on a hash-based sample of about ``rows_per_language`` distinct full texts per label.

    Each task trains all bit classifiers on an equal partition of the sample, and the results are
    averaged. A bit's loss weight for a language is based on its accuracy on short excerpts of
    held-out texts.

    Rows with a null label or no letters are skipped. Texts are deduplicated so that duplicates
    cannot dominate the sample, and ids are not used. With no usable rows, the model predicts
    undetermined for every text.
    """
    examples_df = labelled_df.select(
        F.xxhash64(quoted_col(text), F.lit(SEED)).alias("draw"),
        quoted_col(label).cast("string").alias("label"),
        _bytes_if_has_letter(text).alias("text"),
    ).dropna()
    label_counts_df = examples_df.groupBy("label").agg(F.count_distinct("draw"))
    counts = sorted(label_counts_df.take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has over {MAX_LANGUAGES} distinct values.")
    languages = tuple(language for language, _ in counts)
    code_matrix = codewords(len(languages))
    if not languages:
        return LanguageModel((), code_matrix, np.empty(0), np.empty(0))

    label_index = (
        F.array_position(F.lit(list(languages)), F.col("label")).cast("int") - 1
    )
    sample_fraction = F.lit([rows_per_language / count for _, count in counts])[
        label_index
    ]
    n_rows = sum(min(count, rows_per_language) for _, count in counts)
    partition_key = F.pmod("draw", F.lit(math.ceil(n_rows / ROWS_PER_TASK))).alias(
        "part"
    )
    raw_sample_df = examples_df.filter(
        F.shiftrightunsigned("draw", 11) / 2**53 < sample_fraction
    )
    sample_df = checkpoint(
        raw_sample_df.select(
            partition_key, "draw", label_index.alias("language"), "text"
        ).distinct()
    )
    # Languages with very few texts need all of them for training.
    can_hold_out = F.lit([count >= 2 * SET_ASIDE_ONE_IN for _, count in counts])[
        F.col("language")
    ]
    is_holdout = can_hold_out & (
        F.pmod(F.xxhash64("draw"), F.lit(SET_ASIDE_ONE_IN)) == 0
    )
    train_df = sample_df.filter(~is_holdout)
    classifiers = _train_and_sum_classifiers(train_df, code_matrix) / max(
        1, train_df.count()
    )

    def count_correct_bits(
        columns: list[np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for language, content in zip(*columns):
            normalized = _normalize_text(content)
            starts = (i * len(normalized) // EXCERPTS for i in range(EXCERPTS))
            logits = [
                _compute_logits(classifiers, normalized[i : i + EXCERPT_BYTES])
                for i in starts
            ]
            yield int(language), (logits * code_matrix[language] > 0).sum(axis=0)

    correct_counts = np.ones(code_matrix.shape)
    holdout_df = sample_df.filter(is_holdout).select("language", "text")
    correct_by_language = collect_summaries(holdout_df, count_correct_bits)
    for language, n_correct in correct_by_language.items():
        correct_counts[language] += n_correct
    release(sample_df)
    return LanguageModel(
        languages,
        code_matrix,
        classifiers,
        correct_counts / correct_counts.mean(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``margin`` and ``ambiguous`` to every row, without a shuffle.

    Predictions depend only on the text, which is processed in full, in chunks. ``ambiguous`` flags
    a margin below ``min_margin``, mixed languages or an unknown script. Ties go to the language
    that sorts first. Text that is null or has no letters is ``und`` and ambiguous, with score 0.
    Duplicate rows are preserved, and existing columns with these names are overwritten. Empty
    input returns an empty DataFrame.
    """
    temp_col = unique_column_name(docs, "guess")
    predictions_df = docs.withColumn(
        temp_col, _predict_language(docs, model, text, min_margin)
    )
    return predictions_df.withColumns(
        {name: F.col(temp_col)[name] for name in LanguagePrediction._fields}
    ).drop(temp_col)


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Drop rows that :func:`identify_languages` flags as ambiguous, leaving the rest unchanged."""
    return docs.filter(~_predict_language(docs, model, text, min_margin).ambiguous)


def _predict_language(
    docs: DataFrame, model: LanguageModel, text: str, min_margin: float
) -> Column:
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_model.value.guess(text.as_py(), min_margin) for text in texts
        ]
        return pa.StructArray.from_arrays(
            list(zip(*predictions)), LanguagePrediction._fields
        )

    return predict_batch(_bytes_if_has_letter(text))


def _bytes_if_has_letter(text: str) -> Column:
    """Cast the text to binary if it contains a letter, otherwise return null."""
    return F.when(quoted_col(text).rlike(r"\p{L}"), quoted_col(text).cast("binary"))


def _normalize_text(text: bytes) -> bytes:
    """Return the case-folded words of the text, each preceded by a single space."""
    casefolded = (
        chunk.decode(errors="replace").casefold().encode() for chunk in split_text(text)
    )
    return b"".join(
        b" ".join([b"", *chunk.translate(_LETTERS_ONLY_TABLE).split()])
        for chunk in casefolded
    )


def _extract_features(normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed 1- to 4-gram buckets and their square-root frequencies, with unit L2 norm."""
    four_grams = np.ndarray(len(normalized), "<u4", normalized + b"   ", strides=1)
    # Sorting is faster for short texts; chunked counting keeps memory bounded for long ones.
    if len(normalized) <= PIECE_BYTES:
        buckets, counts = np.unique(_hash_ngrams(four_grams), return_counts=True)
    else:
        chunks = np.array_split(four_grams, len(normalized) // PIECE_BYTES)
        counts = sum(
            np.bincount(_hash_ngrams(chunk), minlength=2**BUCKET_BITS)
            for chunk in chunks
        )
        buckets = np.flatnonzero(counts)
        counts = counts[counts > 0]
    return buckets, np.sqrt(counts / max(1, counts.sum()), dtype=np.float32)


def _hash_ngrams(four_grams: np.ndarray) -> np.ndarray:
    return (
        (four_grams & _NGRAM_MASKS) * _HASH_MULTIPLIER >> (32 - BUCKET_BITS)
    ).ravel()


def _compute_logits(classifiers: np.ndarray, normalized: bytes) -> np.ndarray:
    buckets, values = _extract_features(normalized)
    return values @ classifiers.take(buckets, axis=0)


def _train_and_sum_classifiers(
    train_df: DataFrame, code_matrix: np.ndarray
) -> np.ndarray:
    """Train classifiers per partition and sum their weights by bucket, scaled by row count."""
    bit_cols = [f"bit_{i}" for i in range(code_matrix.shape[1])]

    def train_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by(
            [(name, "ascending") for name in ("draw", "language", "text")]
        )
        texts = [_normalize_text(text.as_py()) for text in partition["text"]]
        weights = _train_bit_classifiers(
            texts, code_matrix[partition["language"].to_numpy()]
        ) * len(texts)
        nonzero_buckets = np.flatnonzero(weights.any(axis=1))
        return pa.table(
            [nonzero_buckets, *weights[nonzero_buckets].T], names=["bucket", *bit_cols]
        )

    ship_package(train_df.sparkSession)
    schema = ", ".join(["bucket bigint", *(f"{name} float" for name in bit_cols)])
    sums_df = (
        train_df.groupBy("part")
        .applyInArrow(train_partition, schema)
        .groupBy("bucket")
        .sum(*bit_cols)
    )
    buckets, *columns = to_numpy_arrays(sums_df.toArrow().columns)
    summed_weights = np.zeros((2**BUCKET_BITS, len(bit_cols)), np.float32)
    summed_weights[buckets] = np.column_stack(columns)
    return summed_weights


def _train_bit_classifiers(texts: list[bytes], targets: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per +1/-1 column of ``targets`` by stochastic gradient descent.

    Each text is augmented with a random excerpt so that the classifiers also handle short inputs.
    """
    rng = np.random.default_rng(SEED)
    classifiers = np.zeros((2**BUCKET_BITS, targets.shape[1]), np.float32)
    for _ in range(math.ceil(MIN_STEPS / len(texts))):
        for row in rng.permutation(len(texts)):
            length = rng.integers(16, 128)
            start = rng.integers(max(1, len(texts[row]) - length))
            for example in (texts[row], texts[row][start : start + length]):
                buckets, values = _extract_features(example)
                weights = classifiers.take(buckets, axis=0)
                error = (targets[row] - np.tanh(values @ weights / 2)) / 2
                classifiers[buckets] = weights + np.outer(values, LEARNING_RATE * error)
    return classifiers
