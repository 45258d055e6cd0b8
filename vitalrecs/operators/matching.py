"""Matched controls: for every case, the nearest controls of its group, each used once.

A group can be far too large for one task, but only few ages occur in it. So
the best matching is worked out on counts per group and age. It says how many
places of cases and how many controls of each age take part. Both are then
numbered through in order of age, and the place and the control of equal number
form a pair: on a line, pairing in order never costs more than any other way.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrecs.operators.ordering import with_positions
from vitalrecs.storage import broadcast_if_small, checkpointed


def units_taken(points: list[int], wanted: list[int], offered: list[int]) -> list[int]:
    """How many of the units ``offered`` at each point to take, so that moving them to ``wanted`` is shortest.

    ``points`` ascend. All wanted units are met, so at least as many must be
    offered. The cost of having taken x units up to a point is convex in x; its
    bends left and right of the minimum are kept as (place, change of slope).
    """
    wall = points[-1] - points[0] + 1
    left, right, shift = [(0, wall)], [(0, wall)], 0  # left places are negated, right ones lack ``shift``
    met, lowest = 0, [0]
    for i, (want, offer) in enumerate(zip(wanted, offered, strict=True)):
        met += want
        shift += offer
        distance = points[i + 1] - points[i] if i + 1 < len(points) else 0
        if distance:
            heappush(left, (-met, distance))
            _move(left, right, distance, -shift)
            heappush(right, (met - shift, distance))
            _move(right, left, distance, -shift)
        lowest.append(-left[0][0])
    taken = []
    for offer, low in zip(reversed(offered), reversed(lowest[:-1]), strict=True):
        before = min(max(low, met - offer), met)
        taken.append(met - before)
        met = before
    return taken[::-1]


def _move(near: list[tuple[int, int]], far: list[tuple[int, int]], slope: int, shift: int) -> None:
    """Move the bends nearest the minimum, ``slope`` in all, to the other side."""
    while slope:
        place, change = heappop(near)
        part = min(slope, change)
        heappush(far, (-place + shift, part))
        if change > part:
            heappush(near, (place, change - part))
        slope -= part


def _numbering(within: list[str], value: str, per_case: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def number(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(value)
        places, controls = group["cases"] * per_case, group["controls"]
        points, few = group[value].tolist(), places.sum() <= controls.sum()
        short, long = (places, controls) if few else (controls, places)
        taken = np.array(units_taken(points, short.tolist(), long.tolist()), dtype=np.int64)
        used_places, used_controls = (short.to_numpy(), taken) if few else (taken, short.to_numpy())
        return group[[*within, value, "cases"]].assign(
            places=used_places, first_place=used_places.cumsum() - used_places,
            controls=used_controls, first_control=used_controls.cumsum() - used_controls,
        )

    return number


def nearest_controls(people: DataFrame, within: tuple[str, ...], value: str, per_case: int = 4) -> DataFrame:
    """Pairs ``case_id``, ``control_id`` and ``gap``, the difference in ``value``.

    ``people`` has one row per person: ``record_id``, a boolean ``is_case``, the
    columns ``within`` which a pair must agree, and the integer ``value``, none
    of them null. Every case gets ``per_case`` controls of its group and no
    control serves twice; the sum of all gaps of a group is the smallest
    possible. A group with too few controls uses them all. A case without any
    has one row with nulls.
    """
    numbered = checkpointed(with_positions(
        people.select("record_id", "is_case", *within, value), [F.col("record_id").asc()], (*within, value, "is_case"), "_n", "long",
    ))
    ages = numbered.groupBy(*within, value).agg(F.count_if("is_case").alias("cases"), F.count_if(~F.col("is_case")).alias("controls"))
    kinds = ", ".join(f"`{c}` {people.schema[c].dataType.simpleString()}" for c in (*within, value))
    plan = ages.groupBy(*within).applyInPandas(
        _numbering(list(within), value, per_case),
        f"{kinds}, cases long, places long, first_place long, controls long, first_control long",
    )
    plan, _ = broadcast_if_small(checkpointed(plan.where("cases > 0 or controls > 0")))
    placed = numbered.join(plan, [*within, value])

    # A case's places lie one round apart, so that where controls are few each case gets one before any gets two.
    index = F.col("_round") * F.col("cases") + F.col("_n") - 1
    cases = placed.where("is_case").withColumn("_round", F.explode(F.sequence(F.lit(0), F.lit(per_case - 1)))).select(
        *within, F.when(index < F.col("places"), F.col("first_place") + index).alias("_pair"),
        F.col("record_id").alias("case_id"), F.col(value).alias("_case_value"), "_round",
    ).where("_pair is not null or _round = 0")
    controls = placed.where("not is_case and _n <= controls").select(
        *within, (F.col("first_control") + F.col("_n") - 1).alias("_pair"),
        F.col("record_id").alias("control_id"), F.col(value).alias("_control_value"),
    )
    gap = F.abs(F.col("_case_value") - F.col("_control_value")).alias("gap")
    return cases.join(controls, [*within, "_pair"], "left").select("case_id", "control_id", gap)
