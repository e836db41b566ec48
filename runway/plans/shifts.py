"""Days on which a rate moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.plans.fact import NOT_CANCELLED

# Costs closer than this are equal; sums of rounded logarithms differ by far less.
SAME_COST = 1e-7


def best_stretches(flights: np.ndarray, cancelled: np.ndarray) -> list[int]:
    """First days of the stretches of least total cost, for one series of days.

    A stretch costs its negative log-likelihood at its own rate; each one after
    the first costs ``2 * ln(days)`` more. Of equal totals the one with the
    fewest stretches counts, then the one that starts its stretches earliest.
    """
    days = len(flights)
    n, k = (np.concatenate([[0], np.cumsum(x)]).astype(np.float64) for x in (flights, cancelled))
    part = lambda x, of: x * np.log(np.divide(x, of, out=np.ones_like(of), where=x > 0))
    cost, pieces, follows = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days, int)
    # From the last day backwards: the best way to cut all days from ``first`` on.
    for first in range(days - 1, -1, -1):
        of, gone = n[first + 1:] - n[first], k[first + 1:] - k[first]
        total = cost[first + 1:] - part(gone, of) - part(of - gone, of)
        total[:-1] += 2 * np.log(days)
        good = np.flatnonzero(total <= total.min() + SAME_COST)
        good = good[pieces[first + 1 + good] == pieces[first + 1 + good].min()]
        follows[first] = first + 1 + good[0]
        cost[first], pieces[first] = total[good[0]], pieces[follows[first]] + 1
    starts = [0]
    while follows[starts[-1]] < days:
        starts.append(int(follows[starts[-1]]))
    return starts


def cancellation_rate_shifts(current: DataFrame) -> DataFrame:
    """Stretches of days on which each carrier cancelled at one rate.

    Flights are summed by carrier and day first, so a task holds one row per
    calendar day of a carrier, however many flights there are.
    """
    daily = current.groupBy("C_airline", "Flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("C_cancellation") != NOT_CANCELLED).alias("cancelled"))

    def stretches(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("Flight_date", ignore_index=True)
        starts = best_stretches(days["flights"].to_numpy(), days["cancelled"].to_numpy())
        ends = np.append(starts[1:], len(days)) - 1
        sums = np.add.reduceat(days[["flights", "cancelled"]].to_numpy(), starts)
        return pd.DataFrame({
            "C_airline": days["C_airline"].iloc[0], "start_date": days["Flight_date"].iloc[starts].to_numpy(),
            "end_date": days["Flight_date"].iloc[ends].to_numpy(), "flights": sums[:, 0], "cancelled": sums[:, 1],
            "cancel_rate": sums[:, 1] / sums[:, 0]})

    return daily.groupBy("C_airline").applyInPandas(
        stretches, "C_airline string, start_date date, end_date date, flights long, cancelled long, cancel_rate double")
