"""Large tables of counts of a fixed size, counted per partition and summed in Spark."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK = 1 << 14
SCHEMA = "block int, counts binary"


def counter_rows(counts: np.ndarray) -> pa.RecordBatch:
    """The counts of one partition, as rows of SCHEMA; blocks of zeros are left out."""
    parts = counts.astype("<u4").reshape(-1, _BLOCK)
    used = np.flatnonzero(parts.any(axis=1))
    packed = [zlib.compress(parts[i].tobytes(), 1) for i in used]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(packed, pa.binary())], ["block", "counts"])


def summed(rows: DataFrame, size: int) -> np.ndarray:
    """The sums over all partitions. Only this table, whose size is fixed, comes to the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                own = np.frombuffer(zlib.decompress(packed), "<u4").astype("<u8")
                sums[block] = sums[block] + own if block in sums else own
        packed = [zlib.compress(s.tobytes(), 1) for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(packed, pa.binary())], ["block", "counts"])

    total = np.zeros((size // _BLOCK, _BLOCK), np.int64)
    for row in rows.select("block", "counts").repartition(16, "block").mapInArrow(add, SCHEMA).collect():
        total[row["block"]] = np.frombuffer(zlib.decompress(row["counts"]), "<u8")
    return total.reshape(-1)
