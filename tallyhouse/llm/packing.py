"""Cost-balanced packing of documents into fixed-length training sequences.

With per-document attention masking, a segment of ``n`` tokens costs ``a * n + b * n * n``. Two full
sequences can therefore differ widely in cost, and the most expensive one bottlenecks the training
step. To balance the load, segments are assigned longest first to the lowest-cost sequence with
enough remaining capacity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import task_memory, configure_arrow_batch_size
from tallyhouse.llm.texts import lengths_to_offsets, slice_by_bytes
from tallyhouse.llm.tokens import ID_BYTES, Encoder, read_tokenizer

SEQUENCE_TOKENS = 2048

_SEQUENCES_PER_PARTITION = 2**32
_SEGMENTS_PER_BATCH = 512
_SEGMENTS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost double, token_ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Segment cost model. By default, attention and dense layers cost the same at 6,144 tokens."""

    linear: float = 1.0
    quadratic: float = 1 / 6144

    def __call__(self, num_tokens):
        return num_tokens * (self.linear + self.quadratic * num_tokens)


class Placement(NamedTuple):
    """Maps ``length`` tokens of a document, beginning at ``start``, to ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


class _EncodedDocs(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    token_ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    cost: AttentionCost = AttentionCost(),
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack all tokens into sequences.

    Returns one row per segment: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset``, ``cost``, and ``token_ids`` as little-endian unsigned 32-bit integers.

    No shuffle is required. Each task packs its documents in id order, in pools of about
    ``pool_tokens`` tokens, so task retries are deterministic. Total padding per pool is less than
    one sequence. Sequence ids are unique but not consecutive.

    Null or empty texts encode to just ``end_id``, and long texts are split. Length ties are broken
    by the lower id. Every row is packed, including duplicates and rows with a null id. Empty input
    produces empty output.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def pack_pools(batches):
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        for pool in _accumulate_pools(
            _encode_batches(batches, tokenizer_json, end_id), pool_tokens
        ):
            placements = pack_by_cost(pool.lengths.tolist(), capacity, cost)
            for start in range(0, len(placements), _SEGMENTS_PER_BATCH):
                batch_placements = placements[start : start + _SEGMENTS_PER_BATCH]
                yield _pieces(pool, batch_placements, next_sequence_id, cost)
            next_sequence_id += 1 + max(placement.sequence for placement in placements)
            del pool, placements

    def pack_partition(batches):
        with task_memory():
            yield from pack_pools(batches)

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _SEGMENTS_SCHEMA
    )


def build_padded_sequences(
    segments: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assemble segments into sequences: padded ``token_ids``, plus ``lengths`` for masking."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"), F.sum("cost").alias("cost"))
        .withColumns({"lengths": F.col("pieces.length"), "token_ids": padded})
        .drop("pieces")
    )


def pack_by_cost(
    lengths: Sequence[int], capacity: int, cost: Callable[[int], float]
) -> list[Placement]:
    """Pack documents into the minimum number of sequences, greedily balancing cost.

    Segments are assigned longest first to the lowest-cost sequence they fit in. If none has enough
    space, the segment is split to fill the one with the most, and the remainder is requeued.
    """
    pending = [
        (-min(capacity, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapify(pending)
    free_space = [capacity] * -(-sum(lengths) // capacity)
    cost_heap = [(0.0, sequence) for sequence in range(len(free_space))]
    deferred_heap: list[tuple[int, float, int]] = []
    placements = []
    while pending:
        negated_length, document, start = heappop(pending)
        segment_length = -negated_length
        while deferred_heap and -deferred_heap[0][0] >= segment_length:
            heappush(cost_heap, heappop(deferred_heap)[1:])
        while cost_heap and free_space[cost_heap[0][1]] < segment_length:
            sequence_cost, sequence = heappop(cost_heap)
            heappush(deferred_heap, (-free_space[sequence], sequence_cost, sequence))

        sequence_cost, sequence = (
            heappop(cost_heap) if cost_heap else heappop(deferred_heap)[1:]
        )
        length = min(segment_length, free_space[sequence])
        placements.append(
            Placement(
                document, start, length, sequence, capacity - free_space[sequence]
            )
        )
        free_space[sequence] -= length
        if length < segment_length:
            heappush(pending, (length - segment_length, document, start + length))
        if free_space[sequence]:
            heappush(cost_heap, (sequence_cost + cost(length), sequence))
    return placements


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[_EncodedDocs]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(tokenizer_json)
        for rows in slice_by_bytes(batch["text"]):
            token_ids, offsets = encoder.encode(batch["text"][rows])
            terminated_ids = np.insert(token_ids, offsets[1:], end_id)
            # Copy the document ids, since a view would keep the batch's texts in memory.
            yield _EncodedDocs(
                pa.concat_arrays([batch["doc_id"][rows]]),
                np.diff(offsets) + 1,
                terminated_ids,
            )


def _accumulate_pools(
    chunks: Iterable[_EncodedDocs], pool_tokens: int
) -> Iterator[_EncodedDocs]:
    """Buffer encoded documents into pools, flushing at ``pool_tokens`` and at end of input."""

    def flush(buffer):
        doc_ids, lengths, token_ids = zip(*buffer, strict=True)
        buffer.clear()
        return _EncodedDocs(
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )

    buffer, num_tokens = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_tokens += len(chunk.token_ids)
        if num_tokens >= pool_tokens:
            num_tokens = 0
            yield flush(buffer)
    if buffer:
        yield flush(buffer)


def _pieces(
    pool: _EncodedDocs,
    placements: list[Placement],
    first_sequence_id: int,
    cost: AttentionCost,
) -> pa.RecordBatch:
    doc_indices, starts, lengths, sequences, offsets = np.array(placements).T
    pool_offsets = lengths_to_offsets(pool.lengths)[doc_indices] + starts
    token_ids = pool.token_ids.astype("<u4", copy=False)
    return pa.record_batch(
        {
            "doc_id": pool.doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": pool.lengths[doc_indices],
            "sequence_id": sequences + first_sequence_id,
            "offset": offsets,
            "cost": cost(lengths.astype(float)),
            "token_ids": [
                token_ids[i : i + n].tobytes()
                for i, n in zip(pool_offsets, lengths, strict=True)
            ],
        }
    )
