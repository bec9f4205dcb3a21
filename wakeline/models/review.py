"""Report-level scores and incidents from a detector's output, and detector evaluation on injected faults."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.models.detector import Detector
from wakeline.operators.folds import max_before, running_count, running_sum
from wakeline.operators.slices import Slices
from wakeline.operators.windows import WindowConfig, build_windows
from wakeline.schemas import MODEL_FEATURES, REPORT_ID
from wakeline.workspace import materialize_with_metrics

# Scores of identical windows can differ in the last bits depending on batch position. Round them so they still tie.
_SCORE_DECIMALS = 11


class Fault(NamedTuple):
    """A synthetic fault: from mid-window, ``value`` drifts by ``change`` per step, reflected in ``delta`` and ``rate``."""

    value: str
    delta: str
    rate: str
    change: float


FAULTS = {
    "dive": Fault("alt", "delta_alt", "vertical_rate", -900.0),
    "surge": Fault("velocity", "delta_velocity", "acceleration", 45.0),
    "spiral": Fault("true_track", "delta_heading", "turn_rate", 90.0),
}


def score_reports(
    reports: DataFrame, detector: Detector, rules: WindowConfig = WindowConfig()
) -> DataFrame:
    """Score each report that belongs to a window, to locate anomalies along an aircraft's track.

    A feature's error is the squared error at the report's step, averaged over the ``n_windows`` that contain it.
    ``score`` is the mean across features, and ``main_error`` is the largest error, that of ``main_feature``. Windows
    are never materialized, and each task partially aggregates the windows it builds before the next shuffle.
    """
    report_cols = ("ts", "lat", "lon", "alt")
    n_features = len(MODEL_FEATURES)
    windows = build_windows(
        reports,
        rules,
        totals={"members": F.collect_list(F.struct(*REPORT_ID, *report_cols))},
    )
    scored = windows.select("icao24", "members", detector.cell_errors().alias("errors"))
    scored = scored.withColumn(
        "window_score", _total_error("errors") / F.size("errors")
    )
    steps = scored.select(
        "icao24",
        "errors",
        "window_score",
        F.posexplode("members").alias("step", "report"),
    )
    errors = (
        F.col("errors")[F.col("step") * n_features + i] for i in range(n_features)
    )
    averaged = (
        steps.select("*", "report.*")
        .groupBy(*REPORT_ID, "icao24", *report_cols)
        .agg(
            F.count("*").cast("int").alias("n_windows"),
            F.max("window_score").alias("peak_window_score"),
            F.array(*map(F.avg, errors)).alias("errors"),
        )
    )
    score_cols = {
        "score": _total_error("errors") / n_features,
        "main_error": F.array_max("errors"),
        "main_feature": _max_error_feature("errors"),
    }
    return averaged.withColumns(score_cols).drop("errors")


def _total_error(errors_col: str) -> Column:
    return F.aggregate(errors_col, F.lit(0.0), lambda total, error: total + error)


def _max_error_feature(errors_col: str) -> Column:
    return F.element_at(
        F.lit(list(MODEL_FEATURES)),
        F.array_position(errors_col, F.array_max(errors_col)).cast("int"),
    )


def find_anomaly_incidents(windows: DataFrame, detector: Detector) -> DataFrame:
    """Merge each aircraft's overlapping or adjacent anomalous windows into one row per incident.

    ``main_feature`` has the largest squared error in the incident, and ``main_share`` is its fraction of the total.
    """
    scored = detector.flag(
        detector.explain(
            windows.select("icao24", "window_start", "window_end", "steps")
        )
    )
    # The id only breaks ties and blocks filter pushdown, which would score each window twice.
    scored = scored.withColumn("id", F.monotonically_increasing_id())
    anomalous, n_anomalous = materialize_with_metrics(scored.filter("is_anomaly"))
    slices = Slices.of(
        anomalous, ["icao24"], ["window_start", "id"], n_rows=n_anomalous
    )
    with_prev_end = slices.accumulate({"covered": max_before(F.col("window_end"))})
    is_incident_start = F.coalesce(
        F.col("window_start") > F.col("covered"), F.lit(True)
    )
    numbered = with_prev_end.accumulate(
        {"incident": running_count(is_incident_start)}
    ).rows()
    incidents = numbered.groupBy("icao24", "incident").agg(
        F.min("window_start").alias("start_ts"),
        F.max("window_end").alias("end_ts"),
        F.count("*").alias("n_windows"),
        F.max("score").alias("peak_score"),
        F.array(*(F.sum(F.col("errors")[i]) for i in range(len(MODEL_FEATURES)))).alias(
            "errors"
        ),
    )
    attribution_cols = {
        "main_feature": _max_error_feature("errors"),
        "main_share": F.try_divide(F.array_max("errors"), _total_error("errors")),
    }
    return incidents.withColumns(attribution_cols).drop("incident", "errors")


def plant(fault: Fault, steps: Column, step_s: int = limits.GRID_STEP_S) -> Column:
    """Inject a fault into the second half of the unscaled steps. Missing values stay missing, and headings wrap around."""

    def apply_fault(step: Column, index: Column) -> Column:
        n_fault_steps = index + 1 - F.floor(F.size(steps) / 2)
        value = step[fault.value] + n_fault_steps * fault.change
        faulty_step = (
            step.withField(
                fault.value,
                F.pmod(value, F.lit(360.0)) if fault.value == "true_track" else value,
            )
            .withField(fault.delta, step[fault.delta] + fault.change)
            .withField(fault.rate, step[fault.rate] + fault.change / step_s)
        )
        return F.when(n_fault_steps > 0, faulty_step).otherwise(step)

    return F.transform(steps, apply_fault)


def evaluate_detector(
    windows: DataFrame, detector: Detector, faults: Mapping[str, Fault] = FAULTS
) -> DataFrame:
    """Compute classification metrics per fault, comparing a faulty copy of every window with the originals.

    ``auc`` is exact: one sliced sort weights each distinct score by the number of original windows that score lower.
    """
    steps = F.col("steps")
    variants = F.array(steps, *(plant(fault, steps) for fault in faults.values()))
    scored = detector.flag(
        detector.score(windows.select(F.posexplode(variants).alias("variant", "steps")))
    )
    conditions = {
        variant: F.col("variant") == variant for variant in range(len(faults) + 1)
    }
    counts = [
        F.count_if(condition).alias(f"n_{variant}")
        for variant, condition in conditions.items()
    ]
    flagged_counts = [
        F.count_if(condition & F.col("is_anomaly")).alias(f"flagged_{variant}")
        for variant, condition in conditions.items()
    ]
    by_score = scored.groupBy(F.round("score", _SCORE_DECIMALS).alias("score")).agg(
        *counts, *flagged_counts
    )
    by_score, n_scores = materialize_with_metrics(by_score)
    ranked = Slices.of(by_score, [], ["score"], n_rows=n_scores).accumulate(
        {"so_far": running_sum(F.col("n_0"))}
    )

    def compute_metrics(variant: int, name: str) -> Column:
        n_windows, true_positives, false_positives = (
            F.zeroifnull(F.sum(count))
            for count in ("n_0", f"flagged_{variant}", "flagged_0")
        )
        u_statistic = F.sum(
            F.col(f"n_{variant}") * (F.col("so_far") - F.col("n_0") / 2)
        )
        return F.struct(
            F.lit(name).alias("fault"),
            n_windows.alias("n_windows"),
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            F.try_divide(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            F.try_divide(true_positives, n_windows).alias("recall"),
            F.try_divide(u_statistic, F.pow(n_windows, 2)).alias("auc"),
        )

    results = F.array(
        *(compute_metrics(variant, name) for variant, name in enumerate(faults, 1))
    )
    return ranked.rows().agg(results.alias("results")).select(F.inline("results"))
