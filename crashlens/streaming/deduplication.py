"""Deduplication of redelivered messages in a stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Deduplicate a stream on ``keys``, no matter how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate to its key's partition. Each Arrow batch
    is therefore deduplicated first, so that a hot key cannot overload a single task.
    Select the required columns beforehand: Spark cannot prune columns through ``mapInArrow``.
    """
    keys = list(keys)

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = (
                batch.select(keys).to_pandas().duplicated().to_numpy(dtype=bool)
            )
            yield batch.filter(pa.array(~is_duplicate))

    return df.mapInArrow(deduplicate_within_batches, df.schema).dropDuplicates(keys)
