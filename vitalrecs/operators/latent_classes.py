"""Latent classes of coded records: typical groups in which the codes are independent.

Each class has a share of the records and, for every attribute, a probability
for each value; values are names, null is one of them. The model is fitted by
expectation maximisation. Records alike in all attributes are counted once,
and each step is one pass over those counts: a task adds up, over its rows,
how much every class expects of every value. Only those sums, one for each
class and value, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrecs.storage import checkpointed

SEED = 11
MAX_STEPS = 500
# The fit ends when all further steps together would add less than this to a record's log-likelihood.
LEFT_TO_GAIN = 0.001


def _expected(chances: np.ndarray, shares: np.ndarray, attributes: int):
    """A task's sums: per class and value, then per class, then the log-likelihood."""
    logs, log_shares = np.log(np.maximum(chances, 1e-300)), np.log(np.maximum(shares, 1e-300))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, members, fit = np.zeros_like(chances), np.zeros_like(shares), 0.0
        for part in parts:
            if part.empty:
                continue
            levels, n = np.stack(part["levels"].to_numpy()), part["n"].to_numpy(dtype=float)
            joint = log_shares[:, None] + sum(logs[:, levels[:, a]] for a in range(attributes))
            top = joint.max(axis=0)
            weight = np.exp(joint - top)
            total = weight.sum(axis=0)
            fit += float(n @ (top + np.log(total)))
            weight *= n / total
            members += weight.sum(axis=1)
            for own, row in zip(sums, weight, strict=True):
                own += np.bincount(levels.ravel(), np.repeat(row, attributes), len(own))
        values = np.concatenate([sums.ravel(), members, [fit]])
        yield pd.DataFrame({"place": np.arange(len(values)), "value": values})

    return run


def latent_classes(records: DataFrame, attributes: tuple[str, ...], classes: int, seed: int = SEED) -> DataFrame:
    """Fit ``classes`` latent classes; one row per class, attribute and value that occurs.

    Classes are numbered from 1 by falling share. Values come as text, null as
    null. The fit starts from seeded random numbers. A table without rows has
    no classes.
    """
    spark = records.sparkSession
    schema = "profile int, share double, attribute string, value string, probability double"
    alike = checkpointed(records.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n")))
    listed = F.explode(F.array(*[
        F.struct(F.lit(i).alias("attribute"), F.col(a).cast("string").alias("value")) for i, a in enumerate(attributes)
    ]))
    found = alike.select(listed.alias("_l"), "n").groupBy("_l").agg(F.sum("n").alias("n")).select("_l.*", "n").collect()
    if not found:
        return spark.createDataFrame([], schema)
    found = sorted(found, key=lambda r: (r["attribute"], r["value"] is not None, r["value"] or ""))
    places = [{r["value"]: i for i, r in enumerate(found) if r["attribute"] == a} for a in range(len(attributes))]
    owner, counts = np.array([r["attribute"] for r in found]), np.array([r["n"] for r in found], dtype=float)

    def coded(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            columns = [[place[None if pd.isna(v) else v] for v in part[a]] for a, place in zip(attributes, places, strict=True)]
            yield pd.DataFrame({"levels": list(map(list, zip(*columns, strict=True))), "n": part["n"]})

    texts = alike.select(*[F.col(a).cast("string").alias(a) for a in attributes], "n")
    rows = checkpointed(texts.mapInPandas(coded, "levels array<int>, n long"))

    def scaled(sums: np.ndarray) -> np.ndarray:
        """Sums to 1 within each class and attribute."""
        totals = np.stack([np.bincount(owner, own) for own in sums])
        return sums / np.maximum(totals[:, owner], 1e-300)

    rng = np.random.default_rng(seed)
    chances, shares = scaled(counts * rng.uniform(0.5, 1.5, (classes, len(found)))), np.full(classes, 1 / classes)
    n = counts[owner == 0].sum()
    fits: list[float] = []
    for _ in range(MAX_STEPS):
        step = rows.mapInPandas(_expected(chances, shares, len(attributes)), "place int, value double")
        values = np.zeros(chances.size + classes + 1)
        for place, value in step.groupBy("place").agg(F.sum("value")).collect():
            values[place] = value
        chances, shares = scaled(values[: chances.size].reshape(chances.shape)), values[chances.size : -1] / n
        fits.append(values[-1] / n)
        if len(fits) > 10:
            # Gains shrink by a nearly constant factor in the end, so what is left is a geometric sum.
            before, gain = fits[-6] - fits[-7], fits[-1] - fits[-2]
            factor = (max(gain, 0) / before) ** 0.2 if before > 0 else 0.0
            if factor < 1 and gain * factor / (1 - factor) < LEFT_TO_GAIN and gain < LEFT_TO_GAIN / 20:
                break
    order = np.argsort(-shares, kind="stable")
    return spark.createDataFrame([
        (number, float(shares[k]), attributes[r["attribute"]], r["value"], float(chances[k, i]))
        for number, k in enumerate(order, 1) for i, r in enumerate(found)
    ], schema)
