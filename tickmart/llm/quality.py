"""A quality classifier: ordinal regression from hashed text features to graded ratings.

The model is fitted on a bounded sample of rated documents, with features computed on the executors.
Scoring is one pass over the corpus without a shuffle.
"""

import math
import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm.arrays import to_list_array, count_pairs, mix64, offsets_of
from tickmart.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal, trend_scores
from tickmart.llm.texts import (
    byte_sizes,
    chunks,
    hash_terms,
    map_chunks,
    tokenize,
    text_or_empty,
)
from tickmart.operators.rows import first_per_key

WORD_FEATURES = 1 << 18
SHAPE_FEATURES = 1 << 12

_NUM_FEATURES = WORD_FEATURES + SHAPE_FEATURES
_WORD_FEATURE_VALUE = 0.25
# Approximately the largest trend score expected by chance across this many word features.
_TREND_NOISE_THRESHOLD = math.sqrt(2 * math.log(WORD_FEATURES))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 12_000,
    l1: float = 0.1,
    l2: float = 0.01,
    steps: int = 150,
) -> OrdinalModel:
    """Fit a model on ``ratings``, which has ``doc_id`` and an integer ``grade`` (higher is better).

    Trains on the full texts of the ``max_examples`` rated documents with the lowest id hashes.
    Ratings with a null or no matching document are ignored. Duplicate ratings resolve to the lowest
    grade, and duplicate document ids to the text with the lowest hash. With a single grade the
    model always predicts it; with no grades it makes no predictions.
    """
    valid_ratings = ratings.select("doc_id", F.col("grade").cast("int")).dropna()
    grades = valid_ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    matched = grades.join(docs.select("doc_id").distinct(), "doc_id")
    sample = matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    deduplicated = first_per_key(
        texts.withColumn("tie", F.xxhash64("text")), ["doc_id"], ["tie"]
    )
    features, labels = _collect_examples(
        deduplicated.orderBy("doc_id").select("grade", "text")
    )
    # Arrow would otherwise retain the sample's memory for the lifetime of the process.
    pa.default_memory_pool().release_unused()
    scales = _feature_scales(features, labels)
    features = features._replace(values=features.values * scales[features.columns])
    model = fit_ordinal(features, labels, _NUM_FEATURES, l1, l2, steps)
    return model._replace(weights=model.weights * scales)


def score_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace ``expected_grade``, ``tail_probability`` and ``keep``.

    The tail probability is P(grade >= ``min_grade``), and ``keep`` is true if it is at least
    ``min_probability``. Scores depend only on the full text, with null treated as empty, so
    duplicate rows score the same. A model with no grades gives null scores and keeps every
    document. Empty input produces empty output.
    """

    @F.arrow_udf("expected double, tail double")
    def predict_grade(texts: pa.Array) -> pa.Array:
        return map_chunks(partial(_predict, model, min_grade), texts)

    null_prediction = F.lit(None).cast("struct<expected: double, tail: double>")
    predicted = predict_grade(text_or_empty()) if len(model.grades) else null_prediction
    return docs.withColumns(
        {
            "expected_grade": predicted["expected"],
            "tail_probability": predicted["tail"],
            "keep": F.coalesce(predicted["tail"] >= min_probability, F.lit(True)),
        }
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract word presence and the square root of each token shape's relative frequency per text.

    A shape encodes a token's case, trailing punctuation, approximate length and whether it repeats
    the previous token. Words capture content; shapes separate prose from lists, all caps and noise.
    """
    tokens = tokenize(texts, fold_case=False)
    stripped = pc.ascii_trim(tokens.terms, string.punctuation)
    word_ids = (hash_terms(pc.utf8_lower(stripped)) % WORD_FEATURES).astype(np.int32)
    is_repeat = np.append(False, tokens.ids[1:] == tokens.ids[:-1])
    is_repeat[tokens.offsets[:-1]] = False
    shape_ids = WORD_FEATURES + np.where(
        is_repeat, 0, _word_shape_ids(tokens.terms, stripped)[tokens.ids]
    )
    features = np.concatenate([word_ids[tokens.ids], shape_ids])
    rows, columns, counts = count_pairs(np.tile(tokens.rows, 2), features)
    values = np.where(
        columns < WORD_FEATURES,
        _WORD_FEATURE_VALUE,
        np.sqrt(counts / tokens.sizes[rows]),
    )
    offsets = offsets_of(np.bincount(rows))
    return SparseRows(offsets, columns.astype(np.int32), values.astype(np.float32))


def _word_shape_ids(terms: pa.Array, stripped: pa.Array) -> np.ndarray:
    """Hash each term's word shape to an id from 1 to ``SHAPE_FEATURES - 1``."""
    last_chars = pc.utf8_slice_codeunits(terms, -1)
    trailing_punct = pc.if_else(
        pc.utf8_is_alnum(last_chars), "", last_chars
    ).dictionary_encode()
    shape_bits = np.minimum(byte_sizes(stripped) // 4, 7).astype(np.uint64)
    for predicate in (
        pc.ascii_is_upper,
        pc.ascii_is_lower,
        pc.utf8_is_alpha,
        pc.ascii_is_decimal,
    ):
        shape_bits = 2 * shape_bits + predicate(stripped).to_numpy(zero_copy_only=False)
    hashes = mix64(
        hash_terms(trailing_punct.dictionary)[trailing_punct.indices.to_numpy()]
        + shape_bits
    )
    return (1 + hashes % (SHAPE_FEATURES - 1)).astype(np.int32)


def _feature_scales(features: SparseRows, grades: np.ndarray) -> np.ndarray:
    """Compute scales that shrink words whose grade trend could be noise, raising their penalty.

    Otherwise the model overfits to the many rare words that happen to be in a low-rated text, and
    underweights the few that caused the rating (Zou, "The adaptive lasso", 2006).
    """
    scales = np.minimum(
        (trend_scores(features, grades, _NUM_FEATURES) / _TREND_NOISE_THRESHOLD) ** 2, 1
    )
    scales[WORD_FEATURES:] = 1
    return scales


def _collect_examples(graded_docs: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and grades of a bounded sample to the driver."""
    schema = "grade int, columns array<int>, values array<float>"
    table = graded_docs.mapInArrow(_featurize_examples, schema).toArrow()

    def flatten_column(name: str, dtype: type) -> np.ndarray:
        return np.concatenate(
            [np.empty(0, dtype), *pc.list_flatten(table[name]).chunks]
        )

    offsets = offsets_of(pc.list_value_length(table["columns"]).to_numpy())
    features = SparseRows(
        offsets,
        flatten_column("columns", np.int32),
        flatten_column("values", np.float32),
    )
    return features, np.array(table["grade"])


def _featurize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        offsets, columns, values = extract_text_features(chunk["text"])
        features = {
            "columns": to_list_array(offsets, columns),
            "values": to_list_array(offsets, values),
        }
        yield pa.record_batch({"grade": chunk["grade"], **features})


def _predict(model: OrdinalModel, min_grade: int, texts: pa.Array) -> pa.Array:
    tails = model.tails(extract_text_features(texts))
    expected = (-np.diff(tails, axis=1) * model.grades).sum(axis=1)
    tail = tails[:, np.searchsorted(model.grades, min_grade)]
    return pa.StructArray.from_arrays([expected, tail], ["expected", "tail"])
