"""Sums of NumPy arrays over all rows, for likelihoods that need more than a few column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(rows: DataFrame, part: Callable[[pd.DataFrame], np.ndarray], by: str | None = None) -> dict | np.ndarray:
    """The sum of ``part`` over batches of ``rows``, an array of fixed size for any number of rows.

    Every task adds up its own batches, and Spark adds the tasks' sums; only those reach the
    caller.  With ``by``, an integer column with few values, there is one sum for each value.
    """
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for f in frames:
            for key, own in f.groupby(by) if by else [(0, f)] if len(f) else []:
                found = np.asarray(part(own), float).ravel()
                totals[key] = totals[key] + found if key in totals else found
        for key, total in totals.items():
            yield pd.DataFrame({"key": key, "place": np.arange(len(total)), "value": total})

    found = (rows.mapInPandas(add, "key long, place int, value double")
             .groupBy("key", "place").agg(F.sum("value").alias("value")).toPandas().sort_values(["key", "place"]))
    if not by:
        return found["value"].to_numpy()
    return {int(k): own["value"].to_numpy() for k, own in found.groupby("key")}
