"""Lasting shifts in the daily output of loading areas."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.operators.analytics import without_volume_outliers
from haulmart.schema import VOLUME

SHIFTS = "loading_area string, from_date date, to_date date, days int, mean_volume_bcm double"
PENALTY = 3.0


def cut_levels(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Starts of the consecutive stretches that fit ``values`` best.

    The squared differences from each stretch's mean, plus ``penalty`` * ln(n) times
    the variance between neighbours for each stretch, have the least total. Of
    equal totals the one with the fewest stretches counts, then with the earliest cuts.
    """
    n = len(values)
    steps = np.diff(values)
    price = penalty * np.log(n) * (float(np.mean(steps**2)) / 2 if n > 1 else 0.0)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    tie = 1e-9 * squares[-1]
    total, cuts = np.zeros(n + 1), [()]
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        cost = total[:end] + np.maximum(spread, 0) + price
        total[end] = cost.min()
        equal = np.flatnonzero(cost <= total[end] + tie).tolist()
        cuts.append(min(((*cuts[s], s) for s in equal), key=lambda found: (len(found), found)))
    return list(cuts[n])


def output_level_shifts(silver: DataFrame) -> DataFrame:
    """The stretches of dates over which each loading area's daily output kept one level.

    Trips without a date or volume, and those with an outlying volume, are left
    out; dates without trips are skipped. Trips are summed per area and date
    first, so a group holds as many rows as the calendar has days at most.
    """
    usable = without_volume_outliers(silver.where(F.col("operation_date").isNotNull() & F.col(VOLUME).isNotNull()))
    daily = usable.groupBy("loading_area", "operation_date").agg(F.sum(VOLUME).alias("volume"))

    def stretches(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("operation_date", ignore_index=True)
        starts = cut_levels(days["volume"].to_numpy())
        parts = [days.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(days)], strict=True)]
        return pd.DataFrame(
            {
                "loading_area": [p["loading_area"].iloc[0] for p in parts],
                "from_date": [p["operation_date"].iloc[0] for p in parts],
                "to_date": [p["operation_date"].iloc[-1] for p in parts],
                "days": [len(p) for p in parts],
                "mean_volume_bcm": [p["volume"].mean() for p in parts],
            }
        )

    return daily.groupBy("loading_area").applyInPandas(stretches, SHIFTS)
