"""Build train and test sets from windows."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.functions.values import finite_or_null, nan_to_null
from wakeline.operators.ordering import is_in_first_n, sort_and_number
from wakeline.operators.sampling import sampling_hash
from wakeline.operators.scaling import Scaler
from wakeline.schemas import MODEL_FEATURES, STEP_FEATURES, WINDOW_KEY

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
STORED_ORDER = ("window_id",)
TIME_ORDER = ("window_start", *WINDOW_KEY)


@dataclass(frozen=True)
class TrainTestSplit:
    """A train/test split at a cutoff in the sort order. Each side is a simple filter, so no shuffle is needed."""

    rows: DataFrame
    order: Sequence[str]
    is_train: Column
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(self.is_train)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(~self.is_train)

    @property
    def name(self) -> Column:
        """The ``split`` column, labelling each row ``train`` or ``test``."""
        return F.when(self.is_train, TRAIN).otherwise(TEST).alias("split")


def split_rows(
    df: DataFrame, order: Sequence[str], train_fraction: float = limits.TRAIN_FRACTION
) -> TrainTestSplit:
    """Assign exactly the first ``floor(train_fraction * N)`` rows by the unique key ``order`` to the train set."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_fraction}."
        )
    n_rows = df.count()
    n_train = math.floor(Fraction(str(train_fraction)) * n_rows)
    return TrainTestSplit(
        df, order, is_in_first_n(df, order, n_train, n_rows), n_train, n_rows - n_train
    )


def split_windows(
    windows: DataFrame,
    train_fraction: float = limits.TRAIN_FRACTION,
    order: Sequence[str] = (),
) -> TrainTestSplit:
    """Split windows by ``order``, which defaults to ``window_id`` if present and to time order otherwise.

    Windows overlap, so the train and test sets share some reports in a segment that spans the cutoff.
    """
    default_order = STORED_ORDER if "window_id" in windows.columns else TIME_ORDER
    return split_rows(windows, order or default_order, train_fraction)


def check_features(
    windows: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> None:
    """Validate the step schema: raise if a required feature is missing, and warn on other field mismatches."""
    stored = windows.schema["steps"].dataType.elementType.names
    if missing := [name for name in features if name not in stored]:
        raise ValueError(
            f"The stored windows lack the features {missing}; they have {stored}."
        )
    if set(stored) != set(STEP_FEATURES):
        log.warning(
            "The stored features %s differ from the expected %s.",
            stored,
            list(STEP_FEATURES),
        )


def to_matrices(
    windows: DataFrame, scaler: Scaler, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Replace ``steps`` with ``x``, the scaled and clipped float32 feature matrix."""
    return windows.withColumn("x", scaler.matrix(features, "float")).drop("steps")


def shuffle_rows(
    df: DataFrame,
    key: Sequence[str],
    seed: int = limits.SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Sort rows in a random order determined only by the seed and their unique key, indexed by ``row_pos``."""
    hashed = df.withColumn("_draw", sampling_hash(key, seed))
    return sort_and_number(hashed, ["_draw", *key], "row_pos", n_rows).drop("_draw")


def flatten_matrices(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Explode ``x`` into one row per window and ``step``, with one column per feature."""
    other_cols = [name for name in df.columns if name != "x"]
    steps = df.select(*other_cols, F.posexplode("x").alias("step", "cells"))
    return steps.select(
        *other_cols,
        "step",
        *(F.col("cells")[i].alias(name) for i, name in enumerate(features)),
    )


def summarize_datasets(datasets: DataFrame) -> DataFrame:
    """Return the matrix shape and the number of missing and infinite values for each split."""
    values = F.flatten("x")
    non_finite = F.filter(values, lambda value: finite_or_null(value).isNull())
    n_infinite = F.size(F.filter("faulty", lambda value: F.abs(value) == float("inf")))
    return (
        datasets.withColumn("faulty", non_finite)
        .groupBy("split")
        .agg(
            F.count("*").alias("n_windows"),
            F.max(F.size("x")).alias("n_steps"),
            F.max(F.array_size(F.get("x", 0))).alias("n_features"),
            F.sum(F.size("faulty") - n_infinite).alias("n_missing"),
            F.sum(n_infinite).alias("n_infinite"),
        )
    )


def count_feature_issues(split: TrainTestSplit, scaler: Scaler) -> DataFrame:
    """Count the unscaled values that are missing, are infinite or will be clipped, per split and feature."""
    steps = split.rows.select(split.name, F.posexplode("steps").alias("step", "fields"))
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col("fields")[name].alias("cell"),
            scaler.standardize(name, finite_or_null(F.col("fields")[name])).alias("z"),
        )
        for name in scaler.scales
    ]
    return (
        steps.select("split", "step", F.inline(F.array(*feature_structs)))
        .groupBy("split", "feature")
        .agg(
            F.count_if(F.col("step") == 0).alias("n_windows"),
            F.count("*").alias("n_cells"),
            *_non_finite_counts(F.col("cell")),
            F.count_if(F.col("z") < limits.SCALED_VALUE.low).alias("n_clipped_low"),
            F.count_if(F.col("z") > limits.SCALED_VALUE.high).alias("n_clipped_high"),
        )
    )


def _non_finite_counts(value: Column) -> list[Column]:
    return [
        F.count_if(nan_to_null(value).isNull()).alias("n_missing"),
        F.count_if(F.abs(value) == float("inf")).alias("n_infinite"),
    ]
