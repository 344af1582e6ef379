"""Detect and redact PII using regex patterns, plus a tagger for formats they cannot express.

The tagger is a conditional random field (CRF) over word shapes. It detects national phone numbers,
obfuscated email addresses, mistyped card numbers, account numbers and keys, and can learn other
formats from a small labelled dataset.

Training and inference cover every word. Most words score so strongly as "outside" that no best path
can label them otherwise. These words split a text into short independent segments, which are
decoded in batches across texts with the same result as decoding each text in full.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clicktide.llm.arrays import TokenizedTexts, split_batches, split_words
from clicktide.llm.crf import LinearChainCrf, train_crf
from clicktide.llm.frames import broadcast_model
from clicktide.llm.pii_patterns import find_pattern_spans
from clicktide.llm.text import valid_utf8_text, replace_spans
from clicktide.settings import require_positive

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "tagged": pa.bool_(),
        }
    )
)
# Every PII regex match contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"
_WORDS_PER_CHUNK = 2**12
# Leading and trailing punctuation to strip from a value.
_OPENING, _CLOSING = "\"'<", "\"'>.,;:!?#$%&*|"
# The only words used as lexical features.
_CONTEXT_KEYWORDS = frozenset(
    "= at dot api_key bearer key password secret token call phone tel card visa account iban ssn "
    "contact mail host ip commit isbn version".split()
)
_RUN = re.compile(r"[0-9]+|[^\W\d_]+")
_HEX = re.compile("[0-9a-fA-F:]+")
# A word's first N features are also used as context features by the neighbours at these offsets.
_CONTEXT_FEATURE_COUNT = 3
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)


class _WordShapes(NamedTuple):
    """Feature ids for each distinct word shape, and the shape sequence for a batch of texts.

    Shape 0 has only unknown features and is used as padding between texts.
    """

    features: np.ndarray
    sequence: np.ndarray
    places: np.ndarray

    def blocks(self, vocabulary: dict[str, int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each relative offset with the feature ids that shapes contribute at that offset."""
        yield 0, self.features
        for block, offset in enumerate(_NEIGHBOUR_OFFSETS, 1):
            yield offset, self.features[:, :_CONTEXT_FEATURE_COUNT] + block * (
                1 + len(vocabulary)
            )


@dataclass(frozen=True)
class PiiTagger:
    """CRF tagger for PII, using BIO labels.

    Label 0 is "outside"; ``2k + 1`` begins an entity of kind ``k`` and ``2k + 2`` continues it.
    """

    kinds: tuple[str, ...]
    vocabulary: dict[str, int]
    chain: LinearChainCrf

    def label(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's label on the highest-scoring path through its text."""
        labels = np.zeros(len(words.hashes), np.int64)
        if not (self.kinds and len(labels)):
            return labels
        shapes = _build_word_shapes(words, self.vocabulary)
        scores_by_offset = {
            offset: self.chain.emissions(features)
            for offset, features in shapes.blocks(self.vocabulary)
        }

        def compute_emissions(positions: np.ndarray) -> np.ndarray:
            return sum(
                scores.take(shapes.sequence[positions + offset], 0)
                for offset, scores in scores_by_offset.items()
            )

        chunks = np.array_split(shapes.places, len(labels) // _WORDS_PER_CHUNK + 1)
        gains = np.concatenate(
            [self.chain.gains(compute_emissions(chunk)) for chunk in chunks]
        )
        if len(undecided := self.chain.undecided(gains)):
            positions = shapes.places[undecided]
            lengths = np.diff(
                np.flatnonzero(np.diff(positions, prepend=-2) > 1),
                append=len(positions),
            )
            labels[undecided] = self.chain.best_labels(
                compute_emissions(positions), lengths
            )
        return labels

    def tag(self, words: TokenizedTexts) -> Iterator[tuple[int, str, int, int]]:
        """Yield ``(text_index, kind, start, end)`` for each detected entity."""
        labels = self.label(words)
        first_indices = np.flatnonzero(labels % 2 == 1)
        boundaries = np.flatnonzero(np.append((labels == 0) | (labels % 2 == 1), True))
        last_indices = boundaries[boundaries.searchsorted(first_indices, "right")] - 1
        entities = zip(
            labels[first_indices],
            _locate_words(words, first_indices),
            _locate_words(words, last_indices),
        )
        for (
            label,
            (first_word, text_index, start),
            (last_word, _, last_start),
        ) in entities:
            start += len(first_word) - len(first_word.lstrip(_OPENING))
            end = last_start + len(last_word.rstrip(_CLOSING))
            if start < end:
                yield text_index, self.kinds[label // 2], start, end


def train_pii_tagger(labelled: DataFrame, max_examples: int = 5_000) -> PiiTagger:
    """Train a tagger on at most ``max_examples`` rows of ``text`` and ``spans`` (kind, start, end).

    Texts should be short, since they are collected to the driver. Null spans are treated as empty.
    If there are no labelled spans at all, the tagger detects nothing.
    """
    require_positive(max_examples=max_examples)
    examples = labelled.select("text", "spans").orderBy(F.xxhash64("text"), "spans")
    table = examples.limit(max_examples).toArrow()
    spans = [text_spans or [] for text_spans in table["spans"].to_pylist()]
    kinds = tuple(sorted({span["kind"] for text_spans in spans for span in text_spans}))
    words = split_words(table["text"].combine_chunks())

    distinct_words = set(_decode_words(words, np.arange(len(words.hashes))))
    feature_names = sorted(
        {name for word in distinct_words for name in extract_word_features(word)}
    )
    vocabulary = {name: feature_id for feature_id, name in enumerate(feature_names, 1)}
    labels = np.arange(1 + 2 * len(kinds))
    same_kind = (labels[:, None] + 1) // 2 == labels // 2
    allowed_transitions = (labels == 0) | (labels % 2 == 1) | same_kind

    sequences = []
    if distinct_words:
        boundaries = np.unique(words.bounds)[1:-1]
        features = encode_word_features(words, vocabulary)
        gold_labels = _gold_labels(words, spans, kinds)
        sequences = list(
            zip(np.split(features, boundaries), np.split(gold_labels, boundaries))
        )
    n_features = (1 + len(_NEIGHBOUR_OFFSETS)) * (1 + len(vocabulary))
    return PiiTagger(
        kinds, vocabulary, train_crf(sequences, n_features, allowed_transitions)
    )


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a ``pii`` column with the PII spans in the full ``text``, sorted by start, then kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points, and a ``tagged`` flag
    that is false for regex matches. Spans from different patterns may overlap; tagger spans that
    overlap a regex match are dropped. Null or empty texts have no spans. Rows are processed
    independently.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text", limit=2**21)
        spans_per_text = [
            spans
            for batch in batches
            for spans in _detect_spans(batch["text"], broadcast_tagger.value)
        ]
        return pa.array(spans_per_text, _SPANS_TYPE)

    return docs.withColumn("pii", detect_spans_udf(valid_utf8_text()))


def redact_text(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Null text stays null."""
    return replace_spans(
        text, spans, lambda span: F.format_string("[%s]", F.upper(span.kind))
    )


def extract_word_features(word: str) -> tuple[str, ...]:
    """Return a fixed-length tuple of word shape features at several levels of detail."""
    stripped = word.lstrip(_OPENING).rstrip(_CLOSING)
    normalised = stripped.strip("[]()").lower()
    normalised = normalised.partition("=")[0] or normalised
    digit_runs = [len(run) for run in _RUN.findall(stripped) if run[0].isdigit()]
    fine_shape = _RUN.sub(
        lambda run: str(len(run[0])) if run[0][0].isdigit() else "a", stripped
    )
    coarse_shape = _RUN.sub(
        lambda run: "9" if run[0][0].isdigit() else "aA"[run[0].isupper()], stripped
    )
    shape_chars = "".join(sorted(set(coarse_shape)))[:8]
    return (
        f"exact {fine_shape[:16]}",
        f"word {normalised if normalised in _CONTEXT_KEYWORDS else ''}",
        f"closing {word[len(word.rstrip(_CLOSING)) :][:1]}",
        f"rough {coarse_shape[:8]}",
        f"marks {shape_chars} {len(stripped).bit_length()}",
        f"digits {min(sum(digit_runs), 20)}",
        f"runs {min(len(digit_runs), 5)} {bool(_HEX.fullmatch(stripped))} {min(stripped.count(':'), 3)}",
        f"first {stripped[:1] if stripped[:1] in '0+(' else coarse_shape[:1]} {digit_runs[:1]}",
    )


def encode_word_features(
    words: TokenizedTexts, vocabulary: dict[str, int]
) -> np.ndarray:
    """Return each word's feature ids followed by its neighbours'. Unknown features map to 0."""
    shapes = _build_word_shapes(words, vocabulary)
    blocks = shapes.blocks(vocabulary)
    return np.hstack(
        [
            features[shapes.sequence[shapes.places + offset]]
            for offset, features in blocks
        ]
    )


def _detect_spans(texts: pa.Array, tagger: PiiTagger) -> Iterator[list[tuple]]:
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    tagged_by_row = {row: [] for row in candidate_rows.to_pylist()}
    for row, *span in tagger.tag(split_words(texts)):
        tagged_by_row.setdefault(row, []).append(span)
    for row in range(len(texts)):
        yield (
            _merge(texts[row].as_py(), tagged_by_row[row])
            if row in tagged_by_row
            else []
        )


def _merge(text: str, tagged_spans: list[list]) -> list[tuple]:
    spans, covered = [], np.zeros(len(text), bool)
    for kind, start, end in find_pattern_spans(text):
        spans.append((kind, start, end, False))
        covered[start:end] = True
    spans += [
        (kind, start, end, True)
        for kind, start, end in tagged_spans
        if not covered[start:end].any()
    ]
    # The sort is stable and regex matches arrive in kind order, so ties stay ordered by kind.
    return sorted(spans, key=lambda span: span[1])


def _decode_words(words: TokenizedTexts, indices: np.ndarray) -> list[str]:
    data = words.data.tobytes()
    byte_bounds = (words.starts[indices].tolist(), words.ends[indices].tolist())
    return [data[start:end].decode() for start, end in zip(*byte_bounds)]


def _locate_words(
    words: TokenizedTexts, indices: np.ndarray
) -> Iterator[tuple[str, int, int]]:
    """Return ``(word, text_index, start)`` for each word index, with ``start`` in code points."""
    text_indices = words.bounds.searchsorted(indices, "right") - 1
    starts = words.code_points_before(text_indices, words.starts[indices])
    return zip(_decode_words(words, indices), text_indices.tolist(), starts.tolist())


def _canonicalise_word(word: str) -> str:
    """Return a canonical form with the same features. Nearly all prose maps to a few dozen."""
    stripped = word.rstrip(_CLOSING)
    if (
        not stripped.isalpha()
        or stripped.lower() in _CONTEXT_KEYWORDS
        or _HEX.fullmatch(stripped)
    ):
        return word
    return "xX"[stripped.isupper()] * len(stripped) + word[len(stripped) :]


def _build_word_shapes(
    words: TokenizedTexts, vocabulary: dict[str, int]
) -> _WordShapes:
    encoded_hashes = pa.array(words.hashes).dictionary_encode()
    word_indices = np.arange(len(words.hashes))
    distinct_indices = np.empty(len(encoded_hashes.dictionary), np.int64)
    distinct_indices[encoded_hashes.indices.to_numpy()] = word_indices
    shapes = pa.array(
        map(_canonicalise_word, _decode_words(words, distinct_indices)), pa.string()
    ).dictionary_encode()
    feature_names = [
        extract_word_features(word) for word in shapes.dictionary.to_pylist()
    ]
    feature_ids = [
        [vocabulary.get(name, 0) for name in names] for names in feature_names
    ]

    padding = max(_NEIGHBOUR_OFFSETS)
    n_texts = len(words.bounds) - 1
    positions = word_indices + padding * np.repeat(
        np.arange(1, n_texts + 1), np.diff(words.bounds)
    )
    sequence = np.zeros(len(word_indices) + padding * (n_texts + 1), np.int64)
    sequence[positions] = shapes.indices.take(encoded_hashes.indices).to_numpy() + 1
    return _WordShapes(
        np.array([[0] * len(extract_word_features("")), *feature_ids], np.int32),
        sequence,
        positions,
    )


def _gold_labels(
    words: TokenizedTexts, spans: Sequence[Sequence[dict]], kinds: Sequence[str]
) -> np.ndarray:
    labels, previous_span = [], None
    for word, text_index, start in _locate_words(words, np.arange(len(words.hashes))):
        end = start + len(word)
        span = next(
            (s for s in spans[text_index] if start < s["end"] and s["start"] < end),
            None,
        )
        labels.append(
            2 * kinds.index(span["kind"]) + 1 + (span is previous_span) if span else 0
        )
        previous_span = span
    return np.array(labels)
