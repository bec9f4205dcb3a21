"""Streaming traffic aggregates per hour and one-degree grid cell. Late reports count toward their event-time hour.

The table is partitioned by hour. It holds one totals row per cell, plus one row per aircraft seen in that cell to
support distinct counts. There is no other state: a micro-batch reads and rewrites only the affected hour partitions,
and reports may arrive arbitrarily late.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import schemas
from wakeline.functions.times import HOUR_S, period_index
from wakeline.operators.profile import grid_cell
from wakeline.schemas import DOUBLE, LONG, STRING
from wakeline.sources import files
from wakeline.sources.partitions import upsert
from wakeline.sources.tables import read_or_empty
from wakeline.streaming.runner import read_parquet_stream, start_steps
from wakeline.streaming.tables import MICRO_BATCH, with_micro_batch_field
from wakeline.workspace import materialize

_CELL = ("hour", "lon_cell", "lat_cell")
_TOTALS = {
    "n_reports": LONG,
    "n_aircraft": LONG,
    "n_alt": LONG,
    "n_velocity": LONG,
    "alt": DOUBLE,
    "velocity": DOUBLE,
}
# ``aircraft`` is null in a cell's totals row.
_STORED = with_micro_batch_field(
    schemas.struct(**dict.fromkeys(_CELL, LONG), aircraft=STRING, **_TOTALS)
)
_MEANS = ("alt", "velocity")


def start_hourly_traffic(
    spark: SparkSession,
    lake: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the cells affected by new reports in ``lake``."""
    files.require_disjoint_paths(spark, lake, table)
    reports = read_parquet_stream(
        spark, lake, schemas.report_subschema("ts", "icao24", "lon", "lat", *_MEANS)
    )
    return start_steps(
        reports, checkpoint, interval, functools.partial(_upsert_cells, table=table)
    )


def read_hourly_traffic(spark: SparkSession, table: str) -> DataFrame:
    """Return report and aircraft counts, mean altitude and mean velocity per hour and grid cell."""
    cells = read_or_empty(spark, table, _STORED).filter(F.col("aircraft").isNull())
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR_S).alias("hour_start")
    means = (F.try_divide(name, f"n_{name}").alias(f"mean_{name}") for name in _MEANS)
    return cells.select(hour_start, *_CELL[1:], "n_reports", "n_aircraft", *means)


def _upsert_cells(reports: DataFrame, batch_id: int, table: str) -> None:
    hour = period_index(F.unix_seconds("ts"), HOUR_S).alias("hour")
    visits = reports.groupBy(hour, *grid_cell(), F.col("icao24").alias("aircraft")).agg(
        F.count("*").alias("n_reports"),
        F.lit(1).alias("n_aircraft"),
        *(F.count(name).alias(f"n_{name}") for name in _MEANS),
        *(F.sum(name).alias(name) for name in _MEANS),
    )
    upsert(
        materialize(visits.withColumn(MICRO_BATCH, F.lit(batch_id)).to(_STORED)),
        table,
        "hour",
        _add_visits,
    )


def _add_visits(stored: DataFrame, visits: DataFrame) -> DataFrame:
    """Merge per-aircraft aggregates into the cell totals, skipping cells that already include this micro-batch."""
    cells = stored.filter(F.col("aircraft").isNull())
    seen_aircraft = stored.select(*_CELL, "aircraft").dropna()
    updates = visits.join(cells, [*_CELL, MICRO_BATCH], "left_anti")
    updates = updates.join(
        seen_aircraft.withColumn("seen", F.lit(1)), seen_aircraft.columns, "left"
    )
    updates = updates.withColumn(
        "n_aircraft", F.col("n_aircraft") - F.zeroifnull("seen")
    ).drop("seen")
    totals = cells.unionByName(updates).groupBy(*_CELL)
    totals = totals.agg(
        *(F.sum(name).alias(name) for name in _TOTALS),
        F.max(MICRO_BATCH).alias(MICRO_BATCH),
    )
    all_aircraft = seen_aircraft.union(
        updates.filter(F.col("n_aircraft") > 0).select(seen_aircraft.columns)
    )
    return totals.unionByName(all_aircraft, allowMissingColumns=True)
