"""Shuffle large numbers of small records as packed arrays.

The overhead of a Spark row is several times the size of a hash. Each slice of text therefore emits one
row per bucket, packing all its records for that bucket, and downstream tasks process one bucket at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from stationflow.llm.arrays import find_equal_runs, counts_to_offsets
from stationflow.llm.tasks import binary_array, text_bytes

# Buckets are hash-partitioned across tasks, so avoiding skew requires many more buckets than tasks.
_MIN_BUCKETS = 256


def bucket_count(total_size: int | None, bucket_size: int) -> int:
    """Return a bucket count that splits ``total_size`` into buckets of at most roughly ``bucket_size``."""
    return max(_MIN_BUCKETS, math.ceil((total_size or 0) / bucket_size))


def pack_buckets(bucket_ids: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per non-empty ``bucket``, with a binary column for each field."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts, counts = find_equal_runs(bucket_ids[order])
    offsets = counts_to_offsets(counts)
    packed = {
        name: binary_array(values[order], offsets * values.itemsize)
        for name, values in fields.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), **packed}
    )


def unpack_field(bucket: pa.Table, field: str, dtype: np.dtype | type) -> np.ndarray:
    """Unpack one field of all records in a bucket into a NumPy array."""
    return np.frombuffer(text_bytes(bucket[field].combine_chunks())[0].tobytes(), dtype)
