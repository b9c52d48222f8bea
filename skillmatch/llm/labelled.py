"""Labelled texts for fitting small models on the driver, and scoring whole tables with them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_package


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: one id in five, by the CRC-32 of its decimal form."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``most`` labelled rows that are not held out.

    The rows with the lowest hashes of their ids are taken, so equal tables give equal samples.
    """
    known = (labels.filter(~held_out(id_col)).select(id_col, F.col(label_col).cast("int").alias("_label")).dropna()
             .orderBy(F.xxhash64(id_col), "_label").limit(most))
    rows = (docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text")).join(F.broadcast(known), id_col)
            .orderBy(F.xxhash64(id_col), "_text").select("_text", "_label").toArrow())
    return rows["_text"].combine_chunks(), rows["_label"].to_numpy()


def fit_logistic(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Newton steps with a small penalty)."""
    inputs, weights = np.column_stack([values, np.ones(len(values))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - labels) + 1e-2 * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(weights[0]), float(weights[1])


def probability(values: np.ndarray, scale: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scale[0] * values + scale[1], -30, 30)))


def score_column(docs: DataFrame, model: Callable[[pa.Array], np.ndarray], text_col: str = "text") -> Column:
    """A column with the model's score of each text; the model reaches every task once."""
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value(texts), pa.float64())

    return score(F.col(text_col).cast("string"))


def scored(docs: DataFrame, model: Callable[[pa.Array], np.ndarray], threshold: float,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, held_out, score, predicted`` for every row of ``docs``."""
    rows = docs.select(id_col, held_out(id_col).alias("held_out"), score_column(docs, model, text_col).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
