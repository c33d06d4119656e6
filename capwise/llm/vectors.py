"""Embedding columns as whole numbers, and as numpy matrices inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there, without null, infinite or undefined entries."""
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(whole, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """One row for each vector; shorter ones go on with zeros."""
    sizes = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, int)
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out
