"""Split a backlog into batches by arrival order."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_arrival(
    df: DataFrame, arrival: Column, num_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive, equal-width ranges of ``arrival``, a non-null integer column."""
    first, last = df.agg(F.min(arrival), F.max(arrival)).first()
    if first is None:
        return [df]
    bounds = sorted(
        {first + (last - first + 1) * i // num_batches for i in range(num_batches + 1)}
    )
    return [
        df.where(arrival.between(low, high - 1))
        for low, high in itertools.pairwise(bounds)
    ]
