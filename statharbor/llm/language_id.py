"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_like,
    struct,
    when,
)

from statharbor.llm.batches import chunk_rows, lengths_to_offsets, segment_sums
from statharbor.llm.columns import text_bytes

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
SMOOTHING = 0.1
# Together these bound the size of the broadcast matrix, at 1 MiB per language.
FEATURE_BITS, MAX_LANGUAGES = 18, 256

# The odd number nearest to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Zero-weight sentinel for n-grams that run past the end of a text. Training reuses it to store the document count.
_DOC_COUNT_FEATURE = 1 << FEATURE_BITS
_CHUNK_BYTES = 256 << 10
# Log-probability of a feature under a uniform distribution. Less likely letters are outside a language's alphabet.
_UNIFORM_LOG_PROB = -FEATURE_BITS * np.log(2)


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained model: sorted `languages`, their log priors, and a broadcast matrix with one row per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: Broadcast


def has_letter(text: Column | str) -> Column:
    return coalesce(regexp_like(text, lit(r"\p{L}")), lit(False))


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lower-cased, space-padded texts, and the offset of each text."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer(
        "".join([*padded, " " * MAX_NGRAM_LENGTH]).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets([len(text) for text in padded])


def _extract_ngram_features(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the hashed feature index of the n-gram at each position, with one row per n-gram length."""
    hashes = np.ones(offsets[-1], np.uint32)
    features = np.empty((MAX_NGRAM_LENGTH, offsets[-1]), np.intp)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        features[shift] = hashes >> np.uint32(32 - FEATURE_BITS)
    for shift in range(1, MAX_NGRAM_LENGTH):
        features[shift:, np.maximum(offsets[1:] - shift, offsets[:-1])] = (
            _DOC_COUNT_FEATURE
        )
    return features


def _alphabet_coverage(
    code_points: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's letters in its language's alphabet, given per-character `weights`."""
    is_letter = np.strings.isalpha(code_points[: offsets[-1]].view("U1"))
    in_alphabet = is_letter & (weights > _UNIFORM_LOG_PROB) & (weights < 0)
    return segment_sums(in_alphabet, offsets) / np.maximum(
        segment_sums(is_letter, offsets), 1
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and feature. `_DOC_COUNT_FEATURE` holds the number of documents."""
    feature_counts = defaultdict(int)
    doc_counts = Counter()
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            doc_counts[language] += len(texts)
            for rows in chunk_rows(texts, _CHUNK_BYTES):
                features = _extract_ngram_features(*_to_code_points(texts[rows]))
                feature_counts[language] += np.bincount(
                    features.ravel(), minlength=_DOC_COUNT_FEATURE + 1
                )
    for language, counts in feature_counts.items():
        counts[_DOC_COUNT_FEATURE] = doc_counts[language]
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(seen)),
                "feature": seen,
                "count": counts[seen],
            }
        )


def train_language_classifier(
    docs: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> LanguageClassifier:
    """Train a classifier on the n-gram counts of the full labelled texts.

    Rows with a null label or no letters are skipped. Duplicate rows are counted every time, and other columns are
    ignored. If there are no valid rows, the classifier has no languages. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` distinct labels.
    """
    labelled = docs.filter(col(label_column).isNotNull() & has_letter(text_column))
    labelled = labelled.select(
        col(label_column).cast("string"), text_bytes(text_column)
    ).toDF("language", "text")
    if docs.select(label_column).dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} distinct values"
        )
    partial_counts = labelled.mapInArrow(
        _count_features, "language string, feature bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(totals["language"].unique().to_pylist())
    counts = np.zeros((len(languages), _DOC_COUNT_FEATURE + 1))
    language_indices = pc.index_in(
        totals["language"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["feature"].to_numpy()] = totals["count"].to_numpy()
    doc_counts = counts[:, _DOC_COUNT_FEATURE]
    seen = np.flatnonzero(counts[:, :_DOC_COUNT_FEATURE].any(axis=0))
    smoothed = counts[:, seen] + SMOOTHING
    weights = np.zeros(counts.shape, np.float32)
    weights[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    return LanguageClassifier(
        tuple(languages), np.log(doc_counts / doc_counts.sum()), broadcast_weights
    )


def predict_language(text: Column | str, classifier: LanguageClassifier) -> Column:
    """Return a struct of the most likely language (`lang_pred`), its posterior probability (`score`) and `own_letters`.

    The posterior is normalized over the trained languages only, so it can be high for text in any other language.
    `own_letters` is the fraction of the text's letters in the predicted language's alphabet, which is low for text in
    another script.

    Text that is null or has no letters gets `und` with zero scores, as does all text if the classifier has no
    languages. Ties go to the first language in sorted order. N-grams unseen in training do not affect the posterior.
    """
    unknown = struct(
        lit(UNDETERMINED).alias("lang_pred"),
        *map(lit(0.0).alias, ("score", "own_letters")),
    )
    if not classifier.languages:
        return unknown

    @arrow_udf("lang_pred string, score double, own_letters double")
    def classify(texts: pa.Array) -> pa.Array:
        log_probs = classifier.log_probabilities.value
        log_joint = np.tile(classifier.log_priors, (len(texts), 1))
        coverage = np.zeros(len(texts))
        for rows in chunk_rows(texts, _CHUNK_BYTES):
            code_points, offsets = _to_code_points(texts[rows])
            features = _extract_ngram_features(code_points, offsets)
            for language_index, weights in enumerate(log_probs):
                log_joint[rows, language_index] += segment_sums(
                    weights.take(features).sum(axis=0), offsets
                )
            row_starts = np.repeat(
                log_joint[rows].argmax(axis=1) * log_probs.shape[1], np.diff(offsets)
            )
            coverage[rows] = _alphabet_coverage(
                code_points, offsets, log_probs.take(row_starts + features[0])
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predicted = pa.array(classifier.languages).take(log_joint.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted, posterior, coverage], ["lang_pred", "score", "own_letters"]
        )

    return when(has_letter(text), classify(text_bytes(text))).otherwise(unknown)


def identify_languages(
    docs: DataFrame,
    classifier: LanguageClassifier,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `lang_pred` and `score` of every input row, regardless of id. Predictions use only the text."""
    predicted = docs.select(
        id_column, predict_language(text_column, classifier).alias("prediction")
    )
    return predicted.select(id_column, "prediction.lang_pred", "prediction.score")


def filter_by_language(
    docs: DataFrame,
    classifier: LanguageClassifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    min_own_letters: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows classified as one of `languages` (default: all trained ones) with a score of at least `min_score`.

    A row is also dropped if the fraction of its letters in the predicted language's alphabet is below
    `min_own_letters`, as happens for scripts unseen in training. Texts without letters are always dropped; if the
    classifier has no languages, no other rows are. Kept rows are returned unchanged.
    """
    if not classifier.languages:
        return docs.filter(has_letter(text_column))
    allowed_languages = set(
        classifier.languages if languages is None else languages
    ) - {UNDETERMINED}
    prediction = predict_language(text_column, classifier)
    is_confident = (prediction.score >= min_score) & (
        prediction.own_letters >= min_own_letters
    )
    return docs.filter(
        prediction.lang_pred.isin(sorted(allowed_languages)) & is_confident
    )
