"""Detect events along a track: position jumps, take-offs, extreme rates, circling and callsign changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.functions.geo import great_circle_m, is_valid_coordinate
from wakeline.functions.motion import angle_delta, is_extreme
from wakeline.functions.values import UNKNOWN_CALLSIGN
from wakeline.operators.folds import running_count
from wakeline.operators.slices import Slices
from wakeline.operators.tracks import as_tracks, gap_seconds
from wakeline.schemas import MESSAGE_KEY, REPORT_ID

_TURN_DECIMALS = 6
# The smallest angle that rounds to 360 degrees at that precision.
_FULL_CIRCLE = 359.9999995


def position_jumps(
    reports: DataFrame, max_speed: float = limits.VELOCITY.high
) -> DataFrame:
    """Return reports that are too far from the aircraft's previous position to be reached at ``max_speed``."""
    position = F.col("lat"), F.col("lon")
    tracks = as_tracks(reports.filter(is_valid_coordinate(*position)))
    lag_cols = {
        "prev_lat": tracks.lag("lat"),
        "prev_lon": tracks.lag("lon"),
        "interval_s": gap_seconds(tracks),
    }
    segments = (
        tracks.with_columns(lag_cols)
        .rows()
        .select(*REPORT_ID, *MESSAGE_KEY, *position, *lag_cols)
    )
    segments = segments.withColumn(
        "distance_m", great_circle_m(F.col("prev_lat"), F.col("prev_lon"), *position)
    )
    return segments.filter(
        F.col("distance_m") > max_speed * F.greatest("interval_s", F.lit(1))
    )


def with_movements(reports: DataFrame, max_gap: int = limits.MAX_GAP_S) -> Slices:
    """Build tracks from reports with a ground status, flagging status changes (``flipped``) and ``confirmed`` ones."""
    tracks = as_tracks(
        reports.filter(F.col("on_ground").isNotNull()), behind=2, ahead=1
    )
    flipped = F.col("flipped")
    tracks = tracks.with_columns(
        {
            "flipped": F.when(
                gap_seconds(tracks) <= max_gap,
                F.col("on_ground") != tracks.lag("on_ground"),
            )
        }
    )
    confirmed = F.coalesce(
        flipped & ~tracks.lag(flipped) & ~tracks.lead(flipped), F.lit(False)
    )
    return tracks.with_columns({"confirmed": confirmed})


def detect_takeoffs_landings(
    reports: DataFrame, max_gap: int = limits.MAX_GAP_S
) -> DataFrame:
    """Return ground status changes. A change is ``confirmed`` if the status is stable for two reports on each side."""
    changes = with_movements(reports, max_gap).rows().filter("flipped")
    movement = F.when(F.col("on_ground"), "landing").otherwise("takeoff")
    return changes.select(
        *REPORT_ID, *MESSAGE_KEY, "lat", "lon", movement.alias("movement"), "confirmed"
    )


def extreme_episodes(reports: DataFrame, max_gap: int = limits.MAX_GAP_S) -> DataFrame:
    """Find runs of reports with extreme rates. ``reverses`` distinguishes sensor spikes from one-directional manoeuvres."""

    def exceeds_both_directions(rate_col: str, limit: float) -> Column:
        return (F.max(rate_col) > limit) & (F.min(rate_col) < -limit)

    tracks = as_tracks(reports)
    continues_episode = (
        is_extreme() & tracks.lag(is_extreme()) & (gap_seconds(tracks) <= max_gap)
    )
    reverses = exceeds_both_directions("vertical_rate", limits.EXTREME_VERTICAL_RATE)
    reverses |= exceeds_both_directions("acceleration", limits.EXTREME_ACCELERATION)
    return _aggregate_episodes(
        tracks,
        is_extreme(),
        continues_episode,
        *peak_rates(),
        reverses.alias("reverses"),
    )


def peak_rates() -> list[Column]:
    """Return aggregate expressions for the maximum absolute vertical rate and acceleration."""
    return [
        F.max(F.abs(rate)).alias(f"peak_{rate}")
        for rate in ("vertical_rate", "acceleration")
    ]


def circling_episodes(
    reports: DataFrame,
    max_gap: int = limits.MAX_GAP_S,
    window_size: int = limits.WINDOW_SIZE,
) -> DataFrame:
    """Find holding patterns and orbits by merging overlapping windows of ``window_size`` reports that turn a full circle."""
    n_turns = window_size - 1
    airborne = reports.filter(~F.col("on_ground") & F.col("true_track").isNotNull())
    tracks = as_tracks(airborne, behind=n_turns, ahead=n_turns)
    turn = F.when(
        gap_seconds(tracks) <= max_gap,
        angle_delta(F.col("true_track"), tracks.lag("true_track")),
    )
    tracks = tracks.with_columns({"turn": turn})

    trailing_window = tracks.neighbours(behind=n_turns - 1)
    net_turn = F.abs(F.sum("turn").over(trailing_window))
    tracks = tracks.with_columns(
        {
            "closes": (F.count("turn").over(trailing_window) == n_turns)
            & (net_turn >= _FULL_CIRCLE)
        }
    )

    # A circle completed within the next ``n_turns`` rows includes this row; within ``n_turns - 1``, the previous row too.
    in_episode = F.max("closes").over(tracks.neighbours(ahead=n_turns))
    continues_episode = F.max("closes").over(tracks.neighbours(ahead=n_turns - 1))
    total_turn = F.round(F.sum(F.when(F.col("linked"), F.col("turn"))), _TURN_DECIMALS)
    return _aggregate_episodes(
        tracks, in_episode, continues_episode, total_turn.alias("total_turn")
    )


def callsign_history(reports: DataFrame) -> DataFrame:
    """Return each aircraft's callsign spans, numbered in order of use. Reusing an earlier callsign starts a new span."""
    callsign = F.col("callsign")
    tracks = as_tracks(reports.filter(~callsign.isin("", UNKNOWN_CALLSIGN)), ahead=1)
    tracks = tracks.with_columns(
        {"next_ts": F.when(tracks.lead(callsign) != callsign, tracks.lead("ts"))}
    )
    spans = tracks.accumulate(
        {"span_idx": running_count(~callsign.eqNullSafe(tracks.lag(callsign)))}
    ).rows()
    return spans.groupBy("icao24", "span_idx", "callsign").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("next_ts").alias("next_ts"),
        F.count("*").alias("n_reports"),
    )


def _aggregate_episodes(
    tracks: Slices, in_episode: Column, continues_episode: Column, *agg_exprs: Column
) -> DataFrame:
    """Sessionize the ``in_episode`` reports into one row per episode, identified by its first report's ID."""
    flagged = tracks.with_columns(
        {"member": in_episode, "linked": F.coalesce(continues_episode, F.lit(False))}
    )
    is_episode_start = F.col("member") & ~F.col("linked")
    episode_reports = (
        flagged.accumulate({"episode": running_count(is_episode_start)})
        .rows()
        .filter("member")
    )
    episodes = episode_reports.groupBy("icao24", "episode").agg(
        *(
            F.max(F.when(is_episode_start, F.col(name))).alias(name)
            for name in REPORT_ID
        ),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_reports"),
        *agg_exprs,
    )
    return episodes.select(*REPORT_ID, *episodes.drop("episode", *REPORT_ID).columns)
