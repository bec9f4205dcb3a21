"""Aircraft category classification from flight behaviour."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.models.storage import load_parameters, save_parameters
from wakeline.sources import files

# Maximum absolute vertical rate for level flight, in m/s.
_LEVEL_FLIGHT_RATE = 1.0
# Caps that limit the effect of spikes on the mean acceleration (m/s^2) and turn rate (deg/s).
_AGILITY_CAPS = {"acceleration": 2.0, "turn_rate": 3.0}
_FOREST_DIR = "forest"


def build_flight_profiles(
    cleaned: DataFrame, report_threshold: int = limits.RICH_AIRCRAFT_ROWS
) -> DataFrame:
    """Return the ``profile`` and modal category of each aircraft with over ``report_threshold`` airborne reports."""
    airborne = cleaned.filter(~F.col("on_ground"))
    climb_rate = F.col("vertical_rate")

    def avg_where(condition: Column, col_name: str) -> Column:
        return F.coalesce(F.avg(F.when(condition, F.col(col_name))), F.avg(col_name))

    features = [
        avg_where(climb_rate > _LEVEL_FLIGHT_RATE, "vertical_rate"),
        avg_where(climb_rate < -_LEVEL_FLIGHT_RATE, "vertical_rate"),
    ]
    features += [
        F.avg(F.least(F.abs(name), F.lit(cap))) for name, cap in _AGILITY_CAPS.items()
    ]
    is_level = F.abs(climb_rate) <= _LEVEL_FLIGHT_RATE
    for name in ("velocity", "alt"):
        features += [
            F.avg(name),
            F.stddev_pop(name),
            F.min(name),
            F.max(name),
            avg_where(is_level, name),
        ]
    profiles = airborne.groupBy("icao24").agg(
        F.count("*").alias("n"), F.array(*features).alias("profile")
    )

    category_counts = (
        airborne.filter(F.col("category") > 0).groupBy("icao24", "category").count()
    )
    modal_category = F.min_by("category", F.struct(-F.col("count"), "category"))
    stated_categories = category_counts.groupBy("icao24").agg(
        modal_category.alias("stated_category")
    )
    return (
        profiles.filter(F.col("n") > report_threshold)
        .drop("n")
        .join(stated_categories, "icao24", "left")
    )


@dataclass(frozen=True)
class CategoryModel:
    """A random forest classifier over flight profiles. ``forest`` is None if there are fewer than two ``classes``."""

    classes: list[int]
    forest: RandomForestClassificationModel | None = None

    @classmethod
    def fit(cls, profiles: DataFrame, seed: int = limits.SEED) -> CategoryModel:
        """Fit on profiles labelled with a ``stated_category``."""
        classes = sorted(
            row[0] for row in profiles.select("stated_category").distinct().collect()
        )
        if len(classes) < 2:
            return cls(classes)
        label = F.array_position(F.lit(classes), F.col("stated_category")) - 1.0
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        train_df = profiles.select(
            array_to_vector("profile").alias("features"),
            label.alias("label", metadata=metadata),
        )
        return cls(
            classes,
            RandomForestClassifier(numTrees=30, maxDepth=6, seed=seed).fit(train_df),
        )

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Add ``predicted_category``, which is null only if the model has no classes."""
        if self.forest is None:
            predictions = profiles.withColumn("prediction", F.lit(0))
        else:
            predictions = self.forest.transform(
                profiles.withColumn("features", array_to_vector("profile"))
            )
        category = F.get(
            F.lit(self.classes).cast("array<int>"), F.col("prediction").cast("int")
        )
        return predictions.select(
            *profiles.columns, category.alias("predicted_category")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the forest and the mapping from label index to category."""
        if self.forest is not None:
            self.forest.write().overwrite().save(files.join(folder, _FOREST_DIR))
        save_parameters(spark, folder, classes=self.classes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CategoryModel:
        """Load a model written by ``save``."""
        classes = load_parameters(spark, folder)["classes"]
        if len(classes) < 2:
            return cls(classes)
        return cls(
            classes,
            RandomForestClassificationModel.load(files.join(folder, _FOREST_DIR)),
        )
