"""Backtesting: replay historical data through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.sources import files
from wakeline.sources.lake import get_arrival_range

# Writes a DataFrame to a new directory.
LandingWriter = Callable[[DataFrame, str], None]


def as_parquet(rows: DataFrame, folder: str) -> None:
    """Write rows to a new directory as Parquet."""
    rows.write.parquet(folder)


def replay(
    history: DataFrame,
    feed: str,
    start_query: Callable[[], StreamingQuery],
    n_deliveries: int = 2,
    land: LandingWriter = as_parquet,
) -> None:
    """Write ``history`` unchanged to the new directory ``feed`` using ``land``, one arrival period at a time, in order.

    Rows with a null ``snapshot_time`` go in the first delivery. After each delivery, ``start_query`` resumes the job
    from its checkpoint, and the job runs until it has processed all available data.
    """
    min_arrival, max_arrival = get_arrival_range(history) or (0, 0)
    period_s = (max_arrival - min_arrival) // n_deliveries + 1
    arrival_time = F.col("snapshot_time")
    for index, start in enumerate(range(min_arrival, max_arrival + 1, period_s)):
        in_period = arrival_time.between(start, start + period_s - 1) | (
            arrival_time.isNull() & (start == min_arrival)
        )
        land(history.filter(in_period), files.join(feed, f"delivery-{index:05}"))
        start_query().awaitTermination()
