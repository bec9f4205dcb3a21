"""Sessionize tracks into segments: consecutive reports with no long gap or change in ground status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline import limits, schemas
from wakeline.functions.geo import great_circle_m, is_valid_coordinate
from wakeline.functions.motion import PreviousValueGetter, step_deltas
from wakeline.functions.times import utc_date
from wakeline.operators.cleaning import (
    clean_reports,
    is_plausible_altitude,
    is_plausible_velocity,
)
from wakeline.operators.folds import first_after, last_before, rows_since, running_count
from wakeline.operators.slices import Slices
from wakeline.operators.tracks import as_tracks, gap_seconds, with_intervals
from wakeline.schemas import DELTAS, SEGMENT_KEY
from wakeline.sources.tables import create_small_df

# The report columns that can still be null after cleaning.
FILLED_COLUMNS = ("true_track", "on_ground", "category")


def starts_segment(
    tracks: Slices, max_gap: int = limits.MAX_GAP_S, split_on_ground: bool = True
) -> Column:
    """Return true on an aircraft's first report, after a gap over ``max_gap``, or when the ground status changes.

    Transitions to or from a null ground status do not count as changes.
    """
    return breaks_from(tracks.lag, max_gap, split_on_ground)


def breaks_from(
    previous: PreviousValueGetter,
    max_gap: int = limits.MAX_GAP_S,
    split_on_ground: bool = True,
) -> Column:
    """Evaluate the ``starts_segment`` condition against the earlier report given by ``previous``."""
    is_start = F.coalesce(
        F.unix_seconds("ts") - F.unix_seconds(previous("ts")) > max_gap, F.lit(True)
    )
    if split_on_ground:
        is_start |= F.coalesce(
            F.col("on_ground") != previous("on_ground"), F.lit(False)
        )
    return is_start


def time_diff(tracks: Slices) -> Column:
    """Return seconds since the aircraft's previous report, even across segments, or 0 for its first report."""
    return F.coalesce(gap_seconds(tracks), F.lit(0)).cast("double")


def sessionize_tracks(
    tracks: Slices,
    max_gap: int = limits.MAX_GAP_S,
    split_on_ground: bool = True,
    fill: Sequence[str] = (),
) -> Slices:
    """Add ``time_diff``, ``segment_id`` (1-based per aircraft) and ``segment_pos`` (0-based per segment).

    The ``fill`` columns are forward-filled, then backfilled, within each segment; an all-null column
    stays null. To ``lag`` a filled column afterwards, the tracks need a lookback of two rows.
    """
    is_start = F.col("_starts")
    flagged = tracks.with_columns(
        {
            "time_diff": time_diff(tracks),
            "_starts": starts_segment(tracks, max_gap, split_on_ground),
        }
    )

    # The search for the nearest non-null value also stops at a segment start, which must not backfill earlier rows.
    nearest, filled = {}, {}
    for name in fill:
        stop = F.when(
            is_start | F.col(name).isNotNull(),
            F.struct(F.col(name).alias("value"), is_start.alias("starts")),
        )
        nearest |= {
            f"_before_{name}": last_before(stop),
            f"_after_{name}": first_after(stop),
        }
        before = F.col(f"_before_{name}")
        after = F.col(f"_after_{name}")
        filled[name] = F.coalesce(
            name,
            F.when(~is_start, before["value"]),
            F.when(~after["starts"], after["value"]),
        )

    indexed = flagged.accumulate(
        {
            "segment_id": running_count(is_start),
            "segment_pos": rows_since(is_start),
            **nearest,
        }
    )
    return indexed.with_columns(filled).drop("_starts", *nearest)


def in_long_segment(segments: Slices, min_rows: int) -> Column:
    """Check whether a report's segment has at least ``min_rows`` rows, using only a bounded lookahead."""
    return (
        F.max("segment_pos").over(segments.neighbours(ahead=min_rows - 1))
        >= min_rows - 1
    )


def filter_segments(
    segments: Slices, min_rows: int = limits.MIN_SEGMENT_ROWS
) -> DataFrame:
    """Return the reports of segments with at least ``min_rows`` rows."""
    return (
        segments.with_columns({"_long": in_long_segment(segments, min_rows)})
        .rows()
        .filter("_long")
        .drop("_long")
    )


def with_step_deltas(segments: Slices) -> Slices:
    """Add speed, altitude and heading deltas relative to the previous report in the segment."""
    return segments.with_columns(
        step_deltas(lambda name: F.when(F.col("segment_pos") > 0, segments.lag(name)))
    )


def segment_reports(
    cleaned: DataFrame,
    max_gap: int = limits.MAX_GAP_S,
    min_rows: int = limits.MIN_SEGMENT_ROWS,
) -> DataFrame:
    """Sessionize reports, fill nulls, add step deltas and drop segments shorter than ``min_rows``."""
    segments = sessionize_tracks(
        as_tracks(cleaned, behind=2, ahead=min_rows - 1), max_gap, fill=FILLED_COLUMNS
    )
    filtered = filter_segments(with_step_deltas(segments), min_rows)
    return filtered.select(*cleaned.columns, "segment_id", "time_diff", *DELTAS)


def segment_lengths(
    reports: DataFrame, max_gap: int = limits.STRICT_GAP_S
) -> DataFrame:
    """Count reports per segment, splitting tracks on time gaps only."""
    segments = sessionize_tracks(as_tracks(reports), max_gap, split_on_ground=False)
    return segments.rows().groupBy(*SEGMENT_KEY).agg(F.count("*").alias("n_reports"))


def gaps_and_segment_lengths(
    reports: DataFrame, max_gap: int = limits.STRICT_GAP_S, n_rows: int | None = None
) -> DataFrame:
    """Compute report counts per ``interval_s`` and ``segment_lengths`` (rows with null ``interval_s``) in one sort."""
    segments = sessionize_tracks(
        with_intervals(as_tracks(reports, n_rows=n_rows)),
        max_gap,
        split_on_ground=False,
    )
    groups = segments.rows().groupingSets(
        [SEGMENT_KEY, ["interval_s"]], *SEGMENT_KEY, "interval_s"
    )
    return groups.agg(F.count("*").alias("n_reports")).dropna(
        "all", subset=["segment_id", "interval_s"]
    )


def window_count(n_rows: Column, size: Column | int) -> Column:
    """Return the number of sliding windows of length ``size`` in a segment of ``n_rows`` rows."""
    return F.greatest(n_rows - size + 1, F.lit(0))


def trainable_segments(
    cleaned: DataFrame,
    max_gap: int = limits.MAX_GAP_S,
    min_rows: int = limits.MIN_SEGMENT_ROWS,
    window_size: int = limits.WINDOW_SIZE,
) -> DataFrame:
    """Return the segments that are long enough for training, with their window counts."""
    segments = sessionize_tracks(as_tracks(cleaned), max_gap).rows()
    totals = segments.groupBy(*SEGMENT_KEY).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_reports"),
        F.count_if("on_ground").alias("n_on_ground"),
        F.count_if(F.col("true_track").isNull()).alias("n_no_heading"),
    )
    length = F.col("n_reports")
    return totals.filter(length >= min_rows).withColumn(
        "n_windows", window_count(length, window_size)
    )


def segment_summaries(
    cleaned: DataFrame,
    max_gap: int = limits.MAX_GAP_S,
    min_rows: int = limits.MIN_SEGMENT_ROWS,
) -> DataFrame:
    """Compute flight statistics per usable segment. Steps to or from invalid coordinates add no distance."""
    tracks = as_tracks(cleaned)
    tracks = tracks.with_columns(
        {f"prev_{name}": tracks.lag(name) for name in ("lat", "lon", "alt")}
    )
    curr = (F.col("lat"), F.col("lon"))
    prev = (F.col("prev_lat"), F.col("prev_lon"))
    has_prev = F.col("segment_pos") > 0
    distance = F.when(
        has_prev & is_valid_coordinate(*prev) & is_valid_coordinate(*curr),
        great_circle_m(*prev, *curr),
    )
    alt_delta = F.when(has_prev, F.col("alt") - F.col("prev_alt"))

    def sum_positive(value: Column) -> Column:
        return F.sum(F.greatest(value, F.lit(0.0)))

    segments = sessionize_tracks(tracks, max_gap).rows()
    summaries = segments.groupBy(*SEGMENT_KEY).agg(
        F.min("ts").alias("start_ts"),
        F.count("*").alias("n_reports"),
        (F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))).alias("duration_s"),
        sum_positive(distance).alias("path_m"),
        sum_positive(alt_delta).alias("climb_m"),
        sum_positive(-alt_delta).alias("descent_m"),
        F.max("alt").alias("max_alt"),
        F.avg("velocity").alias("mean_velocity"),
    )
    return summaries.filter(F.col("n_reports") >= min_rows)


def yield_by_day(
    reports: DataFrame,
    max_gap: int = limits.MAX_GAP_S,
    min_rows: int = limits.MIN_SEGMENT_ROWS,
    window_size: int = limits.WINDOW_SIZE,
) -> DataFrame:
    """Return daily counts of the reports dropped by each preprocessing rule and of those used in windows."""
    dated = reports.withColumn("report_date", utc_date(F.unix_seconds("ts")))
    velocity_ok = F.coalesce(is_plausible_velocity(), F.lit(False))
    altitude_ok = F.coalesce(is_plausible_altitude(), F.lit(False))
    cleaning_counts = dated.groupBy("report_date").agg(
        F.count("*").alias("n_reports"),
        F.count_if(~velocity_ok).alias("bad_velocity"),
        F.count_if(velocity_ok & ~altitude_ok).alias("bad_altitude"),
    )

    # Aggregate to one row per segment and day to keep the window partitions below small.
    daily = (
        sessionize_tracks(as_tracks(clean_reports(dated)), max_gap)
        .rows()
        .groupBy(*SEGMENT_KEY, "report_date")
    )
    window = Window.partitionBy(*SEGMENT_KEY)
    n_rows, length = F.col("count"), F.col("length")
    daily = daily.count().withColumns(
        {
            "length": F.sum(n_rows).over(window),
            "remaining": F.sum(n_rows).over(window.orderBy(F.desc("report_date"))),
        }
    )
    is_usable = length >= max(min_rows, window_size)
    segmentation_counts = daily.groupBy("report_date").agg(
        F.sum(F.when(length < min_rows, n_rows)).alias("in_short_segments"),
        F.sum(F.when((length >= min_rows) & ~is_usable, n_rows)).alias(
            "in_windowless_segments"
        ),
        F.sum(F.when(is_usable, n_rows)).alias("in_windows"),
        F.sum(
            F.when(
                is_usable,
                F.least(n_rows, window_count(F.col("remaining"), window_size)),
            )
        ).alias("n_windows"),
    )
    return cleaning_counts.join(segmentation_counts, "report_date", "left").fillna(0)


def segmentation_sweep(
    cleaned: DataFrame,
    max_gaps: Sequence[int] = (60, 120, 300, 600),
    window_sizes: Sequence[int] = (10, 30),
) -> DataFrame:
    """Count segments and windows for each combination of gap threshold and window size, sorting the reports once."""
    tracks = as_tracks(cleaned)
    segment_ids = {
        str(gap): running_count(starts_segment(tracks, gap)) for gap in max_gaps
    }
    partial_counts = (
        tracks.accumulate(segment_ids).rows().groupBy("icao24", *segment_ids).count()
    )
    segments = (
        partial_counts.unpivot(
            ["icao24", "count"], list(segment_ids), "max_gap", "segment_id"
        )
        .groupBy(F.col("max_gap").cast("int").alias("max_gap"), *SEGMENT_KEY)
        .agg(F.sum("count").alias("length"))
        .withColumn("window_size", F.explode(F.lit(list(window_sizes))))
    )
    length = F.col("length")
    size = F.col("window_size")
    totals = segments.groupBy("max_gap", "window_size").agg(
        F.count("*").alias("n_segments"),
        F.count_if(length >= size).alias("usable_segments"),
        F.sum(F.when(length >= size, length)).alias("usable_reports"),
        F.count_distinct(F.when(length >= size, F.col("icao24"))).alias(
            "usable_aircraft"
        ),
        F.sum(window_count(length, size)).alias("n_windows"),
    )
    param_grid = create_small_df(
        cleaned.sparkSession,
        [(gap, size) for gap in max_gaps for size in window_sizes],
        schemas.struct(max_gap=schemas.INT, window_size=schemas.INT),
    )
    return param_grid.join(totals, param_grid.columns, "left").fillna(0)
