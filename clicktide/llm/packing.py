"""Pack tokenized documents into sequences with sum-of-squares bin packing (Csirik et al., 2006).

Each document is split into full sequences and a remainder. The remainder is placed so as to
minimise the sum of squared counts of open sequences per fill level. This keeps gaps of every size
available, so most remainders complete a sequence without being split.

Documents are hash-partitioned into lanes, and each lane is packed independently in a fixed order.
The output is therefore deterministic across file layouts and clusters, and tasks are safe to retry.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicktide.llm.arrays import split_batches
from clicktide.llm.frames import broadcast_model
from clicktide.llm.memory import releasing_memory
from clicktide.llm.text import valid_utf8_text
from clicktide.llm.tokens import TOKEN_ID_DTYPE, Encoder
from clicktide.operators.joins import shuffle_partitions
from clicktide.settings import require_positive

_INT_COLUMNS = (
    "doc_id",
    "copy",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_SEQUENCES_PER_LANE = 2**32
_TEXT_BYTES_PER_BATCH = 2 * 2**20
_PIECES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    copy: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    docs_per_lane: int = 2048,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    ``end_id`` is appended to every document, so a null or empty text yields one token. The output
    columns are ``doc_id``, ``copy``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (little-endian uint32 values).
    Duplicate rows, such as those in a data mix, are all packed and numbered from 0 in ``copy``.
    Rows with a null id are also packed. Every sequence is full except the last in each lane. A task
    keeps one lane's open sequences in memory, at most one per document in the lane.
    """
    require_positive(sequence_length=sequence_length, docs_per_lane=docs_per_lane)
    # Broadcast so the vocabulary is sent once and workers reuse their word cache across tasks.
    encoder = broadcast_model(docs.sparkSession, Encoder(tokenizer_file))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _generate_piece_rows(
            _tokenize_documents(batches, encoder.value, end_id), sequence_length
        )
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=_PIECE_SCHEMA
            )

    n_lanes = docs.count() // docs_per_lane + 1
    return (
        docs.select(F.col("doc_id").cast("long"), valid_utf8_text())
        .withColumn("turn", F.xxhash64("doc_id", "text"))
        .withColumn("lane", F.pmod("turn", n_lanes).cast("int"))
        .repartitionById(min(n_lanes, shuffle_partitions(docs)), "lane")
        .sortWithinPartitions("lane", "turn", "doc_id")
        .mapInArrow(
            lambda batches: releasing_memory(pack_partition(batches)),
            from_arrow_schema(_PIECE_SCHEMA),
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``piece_offsets`` and padded ``ids``.

    A sequence whose length is a power of two is left unpadded, since it can be batched as is.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padding = F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.rpad(
            ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
        ).alias("ids"),
    )


def choose_fill_level(open_counts: np.ndarray, length: int) -> int:
    """Return the fill level of the sequence to append ``length`` tokens to, or 0 for a new one.

    ``open_counts[level]`` is the number of open sequences at each level below the sequence length.
    Moving a sequence changes the sum of squares by ``2 * (target count - current count) + 2``;
    empty and full sequences are not counted. Ties are broken by the highest fill level.
    """
    candidate_counts = open_counts[: len(open_counts) - length + 1]
    cost_delta = np.where(candidate_counts > 0, 1.0 - 2 * candidate_counts, np.inf)
    cost_delta[0] = 0
    cost_delta[:-1] += 2 * open_counts[length:] + 1
    return len(cost_delta) - 1 - int(np.argmin(cost_delta[::-1]))


def pack_lane(
    documents: Iterable[Piece], sequence_length: int
) -> Iterator[list[Piece]]:
    """Pack one lane's documents, yielding each sequence as soon as it is complete."""
    open_counts = np.zeros(sequence_length, np.int64)
    open_by_level: list[list[list[Piece]]] = [[] for _ in range(sequence_length)]
    for remainder in documents:
        while len(remainder.ids) > sequence_length:
            full_piece, remainder = remainder.cut(sequence_length)
            yield [full_piece]
        level = choose_fill_level(open_counts, len(remainder.ids))
        sequence = open_by_level[level].pop() if level else []
        open_counts[level] = len(open_by_level[level])
        # Copy the slice so a buffered remainder does not keep its whole document in memory.
        sequence.append(remainder._replace(ids=remainder.ids.copy()))
        level += len(remainder.ids)
        if level == sequence_length:
            yield sequence
        else:
            open_by_level[level].append(sequence)
            open_counts[level] += 1
    yield from _fill_open_sequences(
        [sequence for bucket in open_by_level for sequence in bucket], sequence_length
    )


def _fill_open_sequences(
    sorted_sequences: list[list[Piece]], sequence_length: int
) -> Iterator[list[Piece]]:
    """Complete the fullest open sequences with pieces split from the emptiest."""
    donor_pieces: list[Piece] = []
    while sorted_sequences or donor_pieces:
        sequence = sorted_sequences.pop() if sorted_sequences else []
        free_slots = sequence_length - sum(len(piece.ids) for piece in sequence)
        while free_slots and (donor_pieces or sorted_sequences):
            donor_pieces = donor_pieces or sorted_sequences.pop(0)
            head, remainder = donor_pieces.pop().cut(free_slots)
            sequence.append(head)
            free_slots -= len(head.ids)
            if len(remainder.ids):
                donor_pieces.append(remainder)
        yield sequence


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int, Piece]]:
    """Tokenize each document into a single piece and yield ``(lane, piece)``."""
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    previous_key, copy_index = None, 0
    for batch in split_batches(batches, "text", limit=_TEXT_BYTES_PER_BATCH):
        keys = zip(*(batch[name].to_pylist() for name in ("lane", "turn", "doc_id")))
        for (lane, doc_hash, doc_id), ids in zip(keys, encoder.encode(batch["text"])):
            copy_index = copy_index + 1 if (doc_hash, doc_id) == previous_key else 0
            previous_key = (doc_hash, doc_id)
            yield lane, Piece(
                doc_id, copy_index, len(ids) + 1, 0, np.concatenate([ids, end_token])
            )


def _generate_piece_rows(
    documents: Iterator[tuple[int, Piece]], sequence_length: int
) -> Iterator[tuple]:
    for lane, lane_documents in groupby(documents, key=lambda item: item[0]):
        sequences = pack_lane(
            (document for _, document in lane_documents), sequence_length
        )
        for sequence_id, sequence in enumerate(sequences, lane * _SEQUENCES_PER_LANE):
            offset = 0
            for doc_id, copy_index, doc_tokens, start, ids in sequence:
                yield doc_id, copy_index, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, ids.tobytes()
                offset += len(ids)
