"""The window table, which supports replacing individual aircraft without rewriting the others.

A full build is partitioned by a hash of the aircraft address. Each refresh adds a *generation* under ``_generations``:
the new windows for its aircraft, and an index mapping every refreshed aircraft to its current generation.
A generation is committed by writing its completion marker, so an interrupted refresh is invisible to readers.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.operators.joins import KeySet
from wakeline.operators.windows import WindowConfig
from wakeline.sources import files
from wakeline.sources.lake import read_partitions
from wakeline.sources.partitions import partitioned_writer
from wakeline.sources.tables import read_or_empty, store

BUCKET = "aircraft_bucket"
STORED_WINDOW_SCHEMA = schemas.struct(schemas.WINDOW, new_steps=schemas.INT)
WINDOW_ENCODING = {
    # Snappy already compresses the overlap between adjacent windows; dictionary encoding would only add overhead.
    "parquet.enable.dictionary": False,
    # Scans do not use statistics for list elements, which make up nearly all of a window's values.
    "parquet.size.statistics.enabled": False,
    **{
        f"parquet.column.statistics.enabled#steps.list.element.{name}": False
        for name in schemas.STEP_FEATURES
    },
}

_GENERATIONS_DIR = "_generations"
_LAYOUT_NOTE = "_layout.json"
_DONE_NOTE = "done.json"
_AIRCRAFT_GENERATION_SCHEMA = schemas.struct(
    icao24=schemas.STRING, version=schemas.LONG, generation=schemas.INT
)
# The layout metadata file marks the table as complete, so Spark's _SUCCESS marker is not needed.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    **WINDOW_ENCODING,
}


class WindowTable:
    """The window table at ``path``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, str(path)

    def rules(self) -> WindowConfig | None:
        """Return the window config of the last full build, or None if no build has completed."""
        layout = files.read_json(self._spark, files.join(self._path, _LAYOUT_NOTE))
        return layout and WindowConfig(**layout["rules"])

    def buckets(self) -> int | None:
        """Return the number of aircraft buckets in the last full build, or None if it was not recorded."""
        return (
            files.read_json(self._spark, files.join(self._path, _LAYOUT_NOTE)) or {}
        ).get("buckets")

    def generations(self) -> int:
        """Return the number of committed refreshes since the full build."""
        count = 0
        while files.exists(self._spark, self._generation(count + 1, _DONE_NOTE)):
            count += 1
        return count

    def holders(self) -> DataFrame:
        """Return the index of refreshed aircraft, with each one's input ``version`` and current ``generation``."""
        return read_or_empty(
            self._spark,
            self._generation(self.generations(), "aircraft"),
            _AIRCRAFT_GENERATION_SCHEMA,
        )

    def read(self) -> DataFrame:
        """Read the current windows for every aircraft."""
        base_df = read_or_empty(self._spark, self._path, STORED_WINDOW_SCHEMA)
        if not (n_generations := self.generations()):
            return base_df
        paths = [self._generation(i + 1, "windows") for i in range(n_generations)]
        refreshed_df = read_partitions(
            self._spark,
            paths,
            schemas.struct(STORED_WINDOW_SCHEMA, generation=schemas.INT),
        )
        index_df = self.holders()
        join_key = F.concat_ws(":", "generation", "icao24")
        current_df = KeySet(index_df.withColumn("place", join_key), "place").keep(
            refreshed_df.withColumn("place", join_key)
        )
        return (
            KeySet(index_df, "icao24")
            .drop(base_df)
            .unionByName(current_df.select(*STORED_WINDOW_SCHEMA.names))
        )

    def write(
        self, windows_df: DataFrame, rules: WindowConfig, n_buckets: int | None = None
    ) -> bool:
        """Overwrite the table, partitioned by ``BUCKET``. If ``windows_df`` is empty, leave no files and return False."""
        files.require_replaceable(self._spark, self._path, BUCKET)
        partitioned_writer(windows_df, [BUCKET]).options(**_WRITE_OPTIONS).parquet(
            self._path, mode="overwrite"
        )
        if has_data := files.has_data_files(self._spark, self._path):
            layout = {"rules": asdict(rules), "buckets": n_buckets}
            files.write_json(self._spark, files.join(self._path, _LAYOUT_NOTE), layout)
        return has_data

    def replace_aircraft(self, aircraft_df: DataFrame, windows_df: DataFrame) -> None:
        """Replace all windows for ``aircraft_df`` (icao24, version) with ``windows_df``; some aircraft may get none."""
        generation = self.generations() + 1
        store(
            windows_df.withColumn("generation", F.lit(generation)),
            self._generation(generation, "windows"),
            WINDOW_ENCODING,
        )
        updated_df = aircraft_df.withColumn("generation", F.lit(generation))
        unchanged_df = self.holders().join(aircraft_df, "icao24", "left_anti")
        store(
            unchanged_df.unionByName(updated_df),
            self._generation(generation, "aircraft"),
        )
        files.write_json(self._spark, self._generation(generation, _DONE_NOTE), {})

    def _generation(self, generation: int, name: str) -> str:
        return files.join(self._path, _GENERATIONS_DIR, str(generation), name)
