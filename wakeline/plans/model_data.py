"""Jobs that turn stored windows into model input."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline import limits, schemas
from wakeline.operators import model_data
from wakeline.operators.model_data import TEST, TRAIN
from wakeline.operators.ordering import sort_and_number
from wakeline.operators.scaling import Scaler
from wakeline.schemas import MODEL_FEATURES
from wakeline.sources import files
from wakeline.sources.mixed import union_batches
from wakeline.sources.tables import read_table, store
from wakeline.sources.window_table import WindowTable

log = logging.getLogger(__name__)

SCALER, SUMMARY = "scaler", "summary"


def read_windows(
    spark: SparkSession, path: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Read stored windows and validate by name that their steps contain the required features."""
    table = WindowTable(spark, path)
    windows = table.read() if table.generations() else read_table(spark, path)
    model_data.check_features(windows, features)
    return windows


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load a scaler saved by an earlier run."""
    return Scaler.from_table(read_table(spark, path, schemas.SCALER))


def prepare_model_data(
    spark: SparkSession,
    windows: str,
    output: str,
    train_share: float = limits.TRAIN_FRACTION,
    seed: int = limits.SEED,
    features: Sequence[str] = MODEL_FEATURES,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Split stored windows, fit a scaler on the training set, and write both scaled sets and the scaler.

    ``order_by`` is a unique sort key for the split, used instead of ``window_id`` or the start time.
    """
    files.require_disjoint_paths(spark, windows, output)
    return write_model_data(
        read_windows(spark, windows, features),
        output,
        train_share,
        seed,
        features,
        order_by,
    )


def write_model_data(
    windows: DataFrame,
    output: str,
    train_share: float = limits.TRAIN_FRACTION,
    seed: int = limits.SEED,
    features: Sequence[str] = MODEL_FEATURES,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``train`` (shuffled), ``test`` (sorted), ``scaler`` and ``summary`` under ``output``.

    Reading a dataset's files in filename order yields its windows in ``row_pos`` order.
    """
    spark = windows.sparkSession
    split = model_data.split_windows(windows, train_share, order_by)
    scaler = Scaler.fit_windows(split.train, features)
    store(scaler.to_table(spark), files.join(output, SCALER))

    matrices = model_data.to_matrices(windows, scaler, features)
    train = model_data.shuffle_rows(
        matrices.filter(split.is_train), split.order, seed, split.n_train
    )
    store(train, files.join(output, TRAIN))
    test = sort_and_number(
        matrices.filter(~split.is_train), split.order, "row_pos", split.n_test
    )
    store(test, files.join(output, TEST))

    datasets = read_model_data(spark, output)
    for row in store(
        model_data.summarize_datasets(datasets), files.join(output, SUMMARY)
    ).collect():
        log.info(
            "%s: %d windows of %d steps by %d features; %d cells missing, %d infinite.",
            *row,
        )
    return datasets


def read_model_data(spark: SparkSession, path: str) -> DataFrame:
    """Read the train and test sets as one DataFrame with a ``split`` column."""
    return union_batches(
        {name: read_table(spark, files.join(path, name)) for name in (TRAIN, TEST)},
        "split",
    )


def fit_scaler(
    spark: SparkSession,
    windows: str,
    output: str,
    train_share: float = limits.TRAIN_FRACTION,
) -> DataFrame:
    """Fit the feature scaler on the training windows only and save it."""
    files.require_disjoint_paths(spark, windows, output)
    split = model_data.split_windows(read_windows(spark, windows), train_share)
    return store(Scaler.fit_windows(split.train).to_table(spark), output)


def apply_scaler(
    spark: SparkSession, windows: str, scaler: str, output: str
) -> DataFrame:
    """Write windows as model input using a saved scaler. Features missing from the scaler become null."""
    for input_path in (windows, scaler):
        files.require_disjoint_paths(spark, input_path, output)
    saved_scaler = load_scaler(spark, scaler)
    if missing_features := saved_scaler.lacking():
        log.warning("The scaler at %s lacks the features %s.", scaler, missing_features)
    return store(
        model_data.to_matrices(read_windows(spark, windows), saved_scaler), output
    )
