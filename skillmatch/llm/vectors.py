"""Embedding vectors as whole numbers, so that scores and distances are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Scaled components are held within this size: then every inner product of up to 8,192
# components is below 2^53, where 64-bit floats still count exactly.
LARGEST = 1 << 20


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component ``x``, held within ``LARGEST``."""
    def scaled(x: Column) -> Column:
        exact = F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))
        return F.floor(exact).cast("int")
    return F.transform(vector, scaled)


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The rows of a list column as a matrix of 64-bit floats; short rows are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = max(int(lengths.max(initial=0)), width or 0)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out
