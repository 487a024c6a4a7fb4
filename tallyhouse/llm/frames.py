"""Spark utilities shared by the corpus operators."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.texts import SLICE_BYTES, slice_by_bytes
from tallyhouse.operators.sizing import estimate_input_bytes
from tallyhouse.sources.store import materialize

MAX_BROADCAST_FINDINGS_BYTES = 16 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_LENGTH = 1024
_CHUNKS_SCHEMA = "name string, start bigint, values array<double>"


def checkpoint_and_clean_shuffle(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared checkpoint directory and delete the upstream shuffle files.

    This truncates the lineage, so a job's peak disk usage is that of its largest step, and
    recovery from executor loss never recomputes anything before the checkpoint.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_and_maybe_broadcast(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint per-document results and add a broadcast hint if the checkpoint is small enough.

    The threshold is higher than for regular lookups because the alternative shuffles all texts.
    """
    checkpointed = checkpoint_and_clean_shuffle(df, name)
    return (
        F.broadcast(checkpointed)
        if estimate_input_bytes(checkpointed) <= MAX_BROADCAST_FINDINGS_BYTES
        else checkpointed
    )


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        F.isnotnull("doc_id")
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice ``SLICE_BYTES``, unless a limit is already configured.

    Batches default to 64 MB, and several copies of each are held in off-heap executor memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


@contextmanager
def task_memory() -> Iterator[None]:
    """Make Arrow use the same allocator as NumPy during a task, then release free memory to the OS.

    Separate allocators would each retain their peak allocation. Python workers are reused across
    tasks, and even idle workers count toward the executor's memory limit.
    """
    original_pool = pa.default_memory_pool()
    original_pool.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)


def per_text(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorized function as an Arrow UDF, in size-bounded slices of complete texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_memory():
            for texts in batches:
                for row_slice in slice_by_bytes(texts, slice_bytes):
                    yield func(texts[row_slice])

    configure_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Catalyst does not inline it into a filter and run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def sum_arrays(
    rows: DataFrame,
    extract_arrays: Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]],
) -> dict[str, np.ndarray]:
    """Sum the fixed-size arrays that ``extract_arrays`` yields per batch, element-wise by name.

    Each partition is pre-aggregated, then the partial sums are split into chunks and reduced in
    parallel. The driver collects only the flattened totals, regardless of the partition count.
    """

    def sum_partition(batches):
        with task_memory():
            totals = _sum_by_key(
                item for batch in batches for item in extract_arrays(batch)
            )
        return _chunks_to_batches(
            ((name, start), total[start : start + _CHUNK_LENGTH])
            for name, total in totals.items()
            for start in range(0, len(total), _CHUNK_LENGTH)
        )

    def sum_chunks(batches):
        return _chunks_to_batches(_sum_by_key(_batches_to_chunks(batches)).items())

    configure_arrow_batch_size(rows.sparkSession)
    partial_sums = rows.mapInArrow(sum_partition, _CHUNKS_SCHEMA).repartition(
        "name", "start"
    )
    chunk_sums = (
        partial_sums.mapInArrow(sum_chunks, _CHUNKS_SCHEMA).toArrow().sort_by("start")
    )
    chunks: dict[str, list[np.ndarray]] = {}
    for (name, _), values in _batches_to_chunks(chunk_sums.to_batches()):
        chunks.setdefault(name, []).append(values)
    return {name: np.concatenate(values) for name, values in chunks.items()}


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open ``(start, end)`` spans into sorted, disjoint ones."""

    def merge(bounds):
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, _span)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return evaluate_once(F.struct(starts.alias("starts"), ends.alias("ends")), merge)


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the intervals of ``[0, length)`` not covered by the already merged ``spans``."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return F.filter(
        F.zip_with(starts, ends, _span), lambda gap: gap["start"] < gap["end"]
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), func)[0]


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _sum_by_key(items: Iterable[tuple[object, np.ndarray]]) -> dict:
    totals = {}
    for key, values in items:
        totals[key] = totals.get(key, 0.0) + np.ravel(values)
    return totals


def _chunks_to_batches(
    chunks: Iterable[tuple[tuple[str, int], np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    rows = [
        {"name": name, "start": start, "values": values}
        for (name, start), values in chunks
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _batches_to_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    for batch in batches:
        for name, start, values in zip(*batch.columns, strict=True):
            yield (name.as_py(), start.as_py()), values.values.to_numpy()
