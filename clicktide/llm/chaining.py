"""Find near-duplicate passages in two texts by chaining exact matches and aligning the gaps.

Texts are arrays of word hashes. ``start`` and ``end`` are word offsets in the later text,
``source_start`` and ``source_end`` in the earlier one; end offsets are exclusive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from clicktide.llm.arrays import ngram_hashes, concat_ranges

# Anchors that occur more often in the source are used only if other matches leave words uncovered.
_MAX_RARE_OCCURRENCES = 8


@dataclass(frozen=True)
class PassageRule:
    """Thresholds and search parameters for detecting duplicate passages.

    A passage has at least ``min_words`` words, an unedited fraction of at least ``min_identity``,
    and no gap longer than ``max_gap`` words. Documents are compared if they share a seed: the
    n-gram of ``seed_words`` words with the smallest hash among ``seed_window`` consecutive ones.
    Within a pair, matches start from anchors of ``anchor_words`` words, and a chain is penalised
    by ``gap_cost`` per skipped word.

    By default every anchor is a seed, since 10 edits in 50 words may leave no longer run intact.
    Longer or fewer seeds are cheaper, but miss edited copies.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 24
    seed_words: int = 4
    seed_window: int = 1
    anchor_words: int = 4
    gap_cost: float = 0.5

    def __post_init__(self) -> None:
        if not (0 < self.anchor_words <= self.seed_words and self.seed_window > 0):
            raise ValueError(
                "anchors and seed windows need a length, anchors at most the seeds'"
            )
        if self.seed_words + self.seed_window - 1 > self.min_words:
            raise ValueError("a passage of min_words must hold a whole window of seeds")


class Match(NamedTuple):
    """A span of words that matches exactly in both texts."""

    start: int
    end: int
    source_start: int
    source_end: int


class Passage(NamedTuple):
    """The span of a chain of matches, with the total word-level edit distance of its gaps."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over ``(value, item)`` entries."""

    def __init__(self, size: int) -> None:
        self._nodes = [(-np.inf, -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        """Update the maximum at a zero-based position with ``entry``."""
        node = position + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], entry)
            node += node & -node

    def best(self, count: int) -> tuple[float, int]:
        """Return the maximum entry in the first ``count`` positions."""
        max_entry = self._nodes[0]
        while count:
            max_entry = max(max_entry, self._nodes[count])
            count -= count & -count
        return max_entry


def find_shared_passages(
    text: np.ndarray, source: np.ndarray, rule: PassageRule
) -> list[Passage]:
    """Return the passages of ``text`` that duplicate ``source``, in order, excluding nested ones.

    Repetitive texts produce many matches, so rare anchors and long matches are tried first. If
    their passages do not cover every candidate span, the search falls back to chaining all matches.
    """
    order, hit_starts, counts = _look_up(text, source, rule.anchor_words)
    if not (candidate_spans := _find_candidate_spans(np.flatnonzero(counts), rule)):
        return []
    is_common = counts > _MAX_RARE_OCCURRENCES
    matches = _merge_anchor_hits(
        order, hit_starts, np.where(is_common, 0, counts), rule.anchor_words
    )
    if not is_common.any():
        return _build_passages(matches, text, source, rule)
    passages = _build_passages(
        [*matches, *_find_long_matches(text, source, rule.min_words)],
        text,
        source,
        rule,
    )
    covered = np.zeros(len(text), bool)
    for passage in passages:
        covered[passage.start : passage.end] = True
    if all(covered[start:end].all() for start, end in candidate_spans):
        return passages
    return _build_passages(
        find_maximal_exact_matches(text, source, rule), text, source, rule
    )


def find_maximal_exact_matches(
    text: np.ndarray, source: np.ndarray, rule: PassageRule
) -> list[Match]:
    """Return all maximal exact matches of at least ``anchor_words`` words, sorted.

    Only the first and last anchors of a match are joined, identified by their differing
    neighbouring words. The cost therefore scales with the number of matches, not their lengths.
    """
    size, stride = rule.anchor_words, len(text) + 1
    if min(len(text), len(source)) < size:
        return []
    text_ngrams, source_ngrams = _dense_rank_hashes(
        ngram_hashes(text, size), ngram_hashes(source, size)
    )
    text_words, source_words = _dense_rank_hashes(text, source)
    # Pad each text with a different sentinel so that matches stop at the boundaries.
    n_words = len(text) + len(source) + 2
    text_words = np.pad(text_words, 1, constant_values=n_words - 2)
    source_words = np.pad(source_words, 1, constant_values=n_words - 1)

    def find_boundary_hits(neighbour_offset: int) -> np.ndarray:
        keys = (
            source_ngrams * n_words
            + source_words[neighbour_offset:][: len(source_ngrams)]
        )
        order = np.argsort(keys)
        base_keys = text_ngrams * n_words
        neighbours = text_words[neighbour_offset:][: len(text_ngrams)]
        hit_starts = keys[order].searchsorted(
            np.concatenate([base_keys, base_keys + neighbours + 1])
        )
        counts = (
            keys[order].searchsorted(
                np.concatenate([base_keys + neighbours, base_keys + n_words])
            )
            - hit_starts
        )
        positions = np.repeat(np.tile(np.arange(len(text_ngrams)), 2), counts)
        return np.sort(
            (order[concat_ranges(hit_starts, counts)] - positions) * stride + positions
        )

    first_hits = find_boundary_hits(0)
    last_hits = find_boundary_hits(size + 1)
    return sorted(
        _build_matches(*np.divmod(first_hits, stride), last_hits - first_hits + size)
    )


def chain_matches(matches: list[Match], rule: PassageRule) -> Iterator[list[Match]]:
    """Split sorted matches into collinear chains, yielding the highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    The penalty separates into one term for each of two adjacent matches, so the best predecessor
    is a prefix maximum over source positions, among the matches behind the sweep line in the text.
    Adjacent matches may overlap by less than an anchor, as happens around a repeated word.
    """
    overlap = rule.anchor_words - 1
    source_ends = np.sort([match.source_end - overlap for match in matches])
    end_ranks = source_ends.searchsorted(
        [match.source_end - overlap for match in matches]
    ).tolist()
    prefix_sizes = source_ends.searchsorted(
        [match.source_start for match in matches], "right"
    ).tolist()
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)

    tree = MaxFenwickTree(len(matches))
    scores = []
    predecessors = []
    for match, prefix_size in zip(matches, prefix_sizes):
        while matches[pending[-1]].end - overlap <= match.start:
            candidate = pending.pop()
            gap_offset = rule.gap_cost * (
                matches[candidate].end + matches[candidate].source_end
            )
            tree.offer(
                end_ranks[candidate], (scores[candidate] + gap_offset, candidate)
            )
        best_score, best_index = tree.best(prefix_size)
        gain = best_score - rule.gap_cost * (match.start + match.source_start)
        scores.append(match.end - match.start + max(gain, 0))
        predecessors.append(best_index if gain > 0 else None)

    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def edit_distance(left: list[int], right: list[int]) -> int:
    """Return the Levenshtein distance between two lists."""
    costs = list(range(len(right) + 1))
    for row, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_word != right_word),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def _look_up(text: np.ndarray, source: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Return the source n-gram sort order, and each text n-gram's start index and count in it."""
    text_ngrams = ngram_hashes(text, size)
    source_ngrams = ngram_hashes(source, size)
    order = np.argsort(source_ngrams, kind="stable")
    source_ngrams = source_ngrams[order]
    hit_starts = source_ngrams.searchsorted(text_ngrams)
    return (
        order,
        hit_starts,
        source_ngrams.searchsorted(text_ngrams, "right") - hit_starts,
    )


def _dense_rank_hashes(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Replace each hash with its dense rank across both arrays."""
    return np.split(
        np.unique(np.concatenate([left, right]), return_inverse=True)[1], [len(left)]
    )


def _find_candidate_spans(
    anchors: np.ndarray, rule: PassageRule
) -> list[tuple[int, int]]:
    """Return the maximal spans that passages could cover, given the anchor positions."""
    if not len(anchors):
        return []
    breaks = np.flatnonzero(np.diff(anchors) > rule.max_gap + rule.anchor_words)
    starts = [anchors[0], *anchors[breaks + 1]]
    ends = np.append(anchors[breaks], anchors[-1]) + rule.anchor_words
    return [
        (start, end)
        for start, end in zip(starts, ends)
        if end - start >= rule.min_words
    ]


def _merge_anchor_hits(
    order: np.ndarray, hit_starts: np.ndarray, counts: np.ndarray, size: int
) -> list[Match]:
    positions = np.repeat(np.arange(len(counts)), counts)
    # Encode adjacent hits on the same diagonal as consecutive integers.
    stride = len(counts) + 1
    hits = np.sort(
        (order[concat_ranges(hit_starts, counts)] - positions) * stride + positions
    )
    run_starts = np.flatnonzero(np.diff(hits, prepend=hits[:1]) != 1)
    return _build_matches(
        *np.divmod(hits[run_starts], stride),
        np.diff(run_starts, append=len(hits)) + size - 1,
    )


def _build_matches(
    diagonals: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[Match]:
    ends = starts + lengths
    bounds = np.stack([starts, ends, starts + diagonals, ends + diagonals], axis=1)
    return [Match(*row) for row in bounds.tolist()]


def _find_long_matches(
    text: np.ndarray, source: np.ndarray, size: int
) -> Iterator[Match]:
    """Yield matches covering every shared run of ``size`` words, each fully extended rightwards."""
    order, hit_starts, counts = _look_up(text, source, size)
    shared_positions = np.flatnonzero(counts)
    cursor = 0
    while cursor < len(shared_positions):
        start = int(shared_positions[cursor])
        source_start = int(order[hit_starts[start]])
        length = size
        while step := min(
            length, len(text) - start - length, len(source) - source_start - length
        ):
            is_equal = (
                text[start + length :][:step] == source[source_start + length :][:step]
            )
            length += step if is_equal.all() else int(is_equal.argmin())
            if not is_equal.all():
                break
        yield Match(start, start + length, source_start, source_start + length)
        cursor = shared_positions.searchsorted(start + length - size, "right")


def _build_passages(
    matches: list[Match], text: np.ndarray, source: np.ndarray, rule: PassageRule
) -> list[Passage]:
    passages = [
        passage
        for chain in chain_matches(sorted(set(matches)), rule)
        for passage in _align_chain(chain, text, source, rule)
    ]
    outermost: list[Passage] = []
    passages.sort(key=lambda p: (p.start, -p.end, p.edits, p.source_start))
    for passage in passages:
        if not outermost or passage.end > outermost[-1].end:
            # A repeated word matches at every offset, so drop passages covered by their neighbours.
            if len(outermost) > 1 and passage.start <= outermost[-2].end:
                outermost.pop()
            outermost.append(passage)
    return outermost


def _align_chain(
    chain: list[Match], text: np.ndarray, source: np.ndarray, rule: PassageRule
) -> Iterator[Passage]:
    """Align the gaps and split at the costliest one until each segment meets ``min_identity``."""
    if chain[-1].end - chain[0].start < rule.min_words:
        return
    edits = [
        _count_gap_edits(left, right, text, source, rule)
        for left, right in pairwise(chain)
    ]
    segments = [(0, len(chain) - 1)]
    while segments:
        first, last = segments.pop()
        first_match = chain[first]
        last_match = chain[last]
        cost = sum(edits[first:last])
        if last_match.end - first_match.start < rule.min_words:
            continue
        length = max(
            last_match.end - first_match.start,
            last_match.source_end - first_match.source_start,
        )
        if length - cost >= rule.min_identity * length:
            yield Passage(
                first_match.start,
                last_match.end,
                first_match.source_start,
                last_match.source_end,
                cost,
            )
        elif first < last:
            middle = (first + last) // 2
            worst_gap = max(
                range(first, last), key=lambda gap: (edits[gap], -abs(gap - middle))
            )
            segments += [(first, worst_gap), (worst_gap + 1, last)]


def _count_gap_edits(
    left: Match, right: Match, text: np.ndarray, source: np.ndarray, rule: PassageRule
) -> float:
    overlap = max(0, left.end - right.start, left.source_end - right.source_start)
    text_gap = text[left.end : right.start + overlap]
    source_gap = source[left.source_end : right.source_start + overlap]
    if max(len(text_gap), len(source_gap)) > rule.max_gap:
        return np.inf
    return edit_distance(text_gap.tolist(), source_gap.tolist())
