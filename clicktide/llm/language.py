"""Identify languages by logistic regression on TF-IDF weights of character n-grams.

Texts are lowercased and non-letters are replaced with spaces. Character n-grams of length one to
three are hashed into a fixed number of features. Document frequencies are computed over all
labelled documents. A single task fits the weights on a bounded sample, a fifth of which is held
out to calibrate the scores.
"""

import pickle
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import sizes_to_offsets, split_batches
from clicktide.llm.frames import broadcast_model, hash_uniform
from clicktide.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from clicktide.llm.memory import release_memory, releasing_memory
from clicktide.llm.text import valid_utf8_text
from clicktide.settings import require_positive

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LONGEST_NGRAM = 3
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_BLOCK_CHARS = 2**17
_HASH_MULTIPLIER = 0x9E3779B1
_CALIBRATION_SHARE = 5


class NgramCounts(NamedTuple):
    """Sparse feature counts for a batch of texts, sorted by text and feature."""

    bounds: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return sublinear term frequency times ``idf``, L2-normalized per text."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.add.reduceat(values**2, self.bounds[:-1]))
        return values / np.repeat(norms, np.diff(self.bounds))


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``rows`` maps each feature to a row of ``weights``. Most features share the all-zero row.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, ngrams: NgramCounts) -> np.ndarray:
        """Return one calibrated logit per text and language."""
        values = ngrams.tf_idf(self.idf)
        rows = self.rows[ngrams.features]
        sums = [
            np.add.reduceat(coef[rows] * values, ngrams.bounds[:-1])
            for coef in self.weights.T
        ]
        return np.stack(sums, axis=1).astype(np.float64) / self.temperature


def train_language_model(
    docs: DataFrame, max_examples: int = 5_000, optimizer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train on the rows that have a ``lang`` and at least one letter in ``text``.

    The weights are fitted on at most ``max_examples`` full texts, sampled by row hash and balanced
    across languages. If no rows qualify, the returned model has no languages.
    """
    require_positive(max_examples=max_examples)
    labelled = (
        docs.select("doc_id", "lang", "text").dropna(subset="lang").where(_has_letter())
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = tuple(sorted(lang_counts))
    if not languages:
        return LanguageModel((), np.empty(0), np.empty(0), np.empty(0))
    idf = _compute_idf(labelled, sum(lang_counts.values()))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _fit_model(batches, languages, idf, optimizer)
        release_memory()
        yield pa.record_batch({"model": [cloudpickle.dumps(model)]})

    sample = _sample_examples(labelled, lang_counts, max_examples)
    (model_row,) = sample.coalesce(1).mapInArrow(fit, "model binary").collect()
    return pickle.loads(model_row.model)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full ``text`` as the only input.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties resolve to the first language in code point order.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("struct<language string, score double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = model_broadcast.value
        letters = build_letter_table()
        for texts in releasing_memory(batches):
            probs = [
                softmax(classifier.logits(ngrams))
                for ngrams in count_ngrams(texts, letters)
            ]
            probs = np.concatenate([np.empty((0, len(classifier.languages))), *probs])
            predicted = pa.array(classifier.languages).take(probs.argmax(axis=1))
            yield pa.StructArray.from_arrays(
                [predicted, probs.max(axis=1)], ["language", "score"]
            )

    prediction = predict(valid_utf8_text())
    return docs.withColumns(
        {
            "lang_pred": F.when(_has_letter(), prediction.language).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), prediction.score).otherwise(0.0),
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows classified as a known language with a probability of at least ``min_score``."""
    scored = identify_languages(docs.select("text", F.struct("*").alias("row")), model)
    meets_threshold = (F.col("score") > 0) & (F.col("score") >= min_score)
    return scored.where(meets_threshold).select("row.*")


def count_ngrams(texts: pa.Array, letters: np.ndarray) -> Iterator[NgramCounts]:
    """Yield n-gram counts for consecutive batches of texts.

    Texts are padded with spaces, so every text has at least one feature.
    """
    pad = " " * (_LONGEST_NGRAM - 1)
    for batch in split_batches(
        [pa.record_batch({"text": texts})], "text", limit=_BLOCK_CHARS
    ):
        padded = [
            f"{pad}{(text or '').lower()}{pad}" for text in batch["text"].to_pylist()
        ]
        bounds = sizes_to_offsets([len(text) for text in padded])
        joined = "".join(padded) + pad
        bases = np.arange(len(bounds), dtype=np.uint32) << _FEATURE_BITS
        keys = counts = None
        # Process long texts in blocks to keep the temporary arrays small.
        for start in range(0, bounds[-1], _BLOCK_CHARS):
            block = joined[start : start + _BLOCK_CHARS + len(pad)]
            prefixes = np.repeat(
                bases[:-1], np.diff(np.clip(bounds, start, start + _BLOCK_CHARS))
            )
            new_keys, new_counts = _count_block(block, prefixes, letters)
            if keys is not None:
                new_keys, inverse = np.unique(
                    np.append(keys, new_keys), return_inverse=True
                )
                new_counts = np.bincount(inverse, np.append(counts, new_counts))
            keys, counts = new_keys, new_counts
        features = (keys & (_N_FEATURES - 1)).view(np.int32)
        yield NgramCounts(keys.searchsorted(bases), features, counts.astype(np.float32))


def _count_block(
    block: str, prefixes: np.ndarray, letters: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct keys and their counts. A key packs the text index above the feature bits."""
    codes = letters[np.frombuffer(block.encode("utf-32-le"), np.uint32)]
    keys = np.empty((_LONGEST_NGRAM, len(prefixes)), np.uint32)
    hashes = np.uint32(0)
    for offset, row in enumerate(keys):
        hashes = (hashes ^ codes[offset : offset + len(prefixes)]) * np.uint32(
            _HASH_MULTIPLIER
        )
        np.bitwise_or(hashes >> (32 - _FEATURE_BITS), prefixes, out=row)
    return np.unique(keys, return_counts=True)


def build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.strings.isalpha(codes.view("U1")), codes, np.uint32(0x20))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _compute_idf(labelled: DataFrame, n_documents: int) -> np.ndarray:
    """Compute smoothed IDF. Each task pre-aggregates, so it emits at most one row per feature."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_N_FEATURES, np.int64)
        letters = build_letter_table()
        for batch in releasing_memory(batches):
            for ngrams in count_ngrams(batch["text"], letters):
                np.add.at(doc_freqs, ngrams.features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial = labelled.select(valid_utf8_text()).mapInArrow(
        count_doc_freqs, "feature long, n long"
    )
    totals = partial.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(_N_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + frequencies))).astype(np.float32)


def _sample_examples(
    labelled: DataFrame, counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Return a stratified sample in deterministic order: ``lang``, ``features`` and ``counts``."""
    quota = max(1, max_examples // len(counts))
    lang_count = F.element_at(
        F.create_map(*map(F.lit, sum(counts.items(), ()))), F.col("lang")
    )
    sample_rank = hash_uniform("doc_id", "text") * lang_count

    @F.arrow_udf("struct<features array<int>, counts array<float>>")
    def extract_features(texts: pa.Array) -> pa.Array:
        parts = list(count_ngrams(texts, build_letter_table()))
        list_arrays = [
            pa.concat_arrays(
                [pa.ListArray.from_arrays(part.bounds, part[field]) for part in parts]
            )
            for field in (1, 2)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["features", "counts"])

    return (
        labelled.withColumn("turn", sample_rank)
        .where(F.col("turn") <= quota)
        .select("turn", "lang", extract_features(valid_utf8_text()).alias("ngrams"))
        .orderBy("turn", "lang")
        .limit(max_examples)
        .select("lang", "ngrams.*")
    )


def _fit_model(
    sample: Iterator[pa.RecordBatch],
    languages: tuple[str, ...],
    idf: np.ndarray,
    optimizer: Ftrl,
) -> LanguageModel:
    """Fit the weights on a training split and the temperature on a stratified holdout set."""
    training, holdout, lang_counts = [], [], Counter()
    is_seen = np.zeros(_N_FEATURES, bool)
    for batch in sample:
        for lang, *fields in zip(
            batch["lang"].to_pylist(), batch["features"], batch["counts"]
        ):
            features, counts = (field.values.to_numpy() for field in fields)
            ngrams = NgramCounts(np.array([0, len(features)]), features, counts)
            lang_counts[lang] += 1
            if lang_counts[lang] % _CALIBRATION_SHARE == 2:
                holdout.append((ngrams, languages.index(lang)))
            else:
                training.append(
                    Example(features, ngrams.tf_idf(idf), languages.index(lang))
                )
                is_seen[features] = True

    seen_features = np.flatnonzero(is_seen)
    dense_index = np.cumsum(is_seen, dtype=np.int32) - 1
    training = [
        example._replace(features=dense_index[example.features]) for example in training
    ]
    fitted_weights = optimizer.fit(training, len(seen_features), len(languages))

    is_active = fitted_weights.any(axis=1)
    rows = np.zeros(_N_FEATURES, np.int32)
    rows[seen_features[is_active]] = np.arange(1, is_active.sum() + 1)
    weights = np.asfortranarray(np.pad(fitted_weights[is_active], ((1, 0), (0, 0))))
    model = LanguageModel(languages, idf, rows, weights)
    logits = np.array([model.logits(ngrams)[0] for ngrams, _ in holdout])
    labels = np.array([label for _, label in holdout])
    return replace(model, temperature=fit_temperature(logits, labels))
