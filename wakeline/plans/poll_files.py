"""Jobs that process a single-machine collector's directory, or an archive of one (see ``sources.poll_files``)."""

import functools
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import limits, schemas
from wakeline.operators import statistics
from wakeline.operators.distributions import Distribution
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.sampling import sample_usable_values
from wakeline.operators.segments import segment_lengths
from wakeline.operators.tracks import count_reports_per_aircraft
from wakeline.operators.windows import WindowConfig
from wakeline.plans.preprocess import read_stored_windows, write_windows
from wakeline.sources import files
from wakeline.sources import lake as lake_io
from wakeline.sources.poll_files import PollFiles, PollFolder
from wakeline.sources.tables import NoInputError, store
from wakeline.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    scratch_space,
)

log = logging.getLogger(__name__)

UNREADABLE = "unreadable_files"
TOTALS_NOTE = "totals.json"
SAMPLE, UNUSABLE = "sample", "unusable_files"
# Batch ids are split into 32 ranges, each wide enough for microsecond timestamps within 10,000 years of 1970.
_ID_RANGE_BITS = 59


def import_poll_files(
    spark: SparkSession, poll_files: str, lake: str, time_zone: str = "UTC"
) -> DataFrame:
    """Import a single-machine collector's files into a lake. ``time_zone`` is the collector's local time zone.

    A rerun appends only missing rows. Unreadable files and totals are recorded under ``import_log_path``. Returns
    the rows of the readable files as stored in the lake, each with its source file's ``path``.
    """
    files.require_disjoint_paths(spark, poll_files, lake)
    log_path = import_log_path(poll_files, lake)
    first_id = first_import_id(spark, lake)
    with scratch_space(spark):
        polls = PollFiles.read(spark, poll_files, time_zone)
        reports = polls.reports(first_id)
        time_ranges = list(filter(None, [lake_io.get_arrival_range(reports)]))
        imported_files = store(
            polls.readable(first_id).select("path", "batch_id"),
            files.join(log_path, "imported_files"),
        )

        def read_imported_reports() -> DataFrame:
            return lake_io.read_time_ranges(spark, lake, time_ranges).join(
                broadcast_if_small(imported_files, polls.n_found), "batch_id"
            )

        n_added = polls.n_rows - read_imported_reports().count()
        if n_added:
            lake_io.append_reports(
                reports, lake, time_ranges if n_added < polls.n_rows else ()
            )
        _write_manifest(polls, log_path, rows_added=n_added)
    log.info("Added %d rows to %s.", n_added, lake)
    return read_imported_reports().select(
        "path", "seq", "batch_id", "snapshot_time", *schemas.OBSERVATION.names
    )


def import_log_path(poll_files: str, lake: str) -> str:
    """Return the lake subdirectory, hidden from readers, that logs the latest import of ``poll_files``."""
    return files.join(
        lake, "_imports", hashlib.sha256(str(poll_files).encode()).hexdigest()[:16]
    )


def preprocess_poll_files(
    spark: SparkSession,
    poll_files: str,
    output: str,
    max_gap: int = limits.MAX_GAP_S,
    min_rows: int = limits.MIN_SEGMENT_ROWS,
    window_size: int = limits.WINDOW_SIZE,
) -> DataFrame:
    """Write windows directly from a collector's directory, or a subdirectory such as one month, without a lake."""
    files.require_disjoint_paths(spark, poll_files, output)
    with scratch_space(spark):
        polls = PollFiles.read(spark, poll_files)
        if not polls.n_found:
            raise NoInputError(f"No poll files found at {poll_files}.")
        return write_poll_windows(
            polls, output, WindowConfig(max_gap, min_rows, window_size)
        )


def write_poll_windows(
    polls: PollFiles, output: str, rules: WindowConfig = WindowConfig()
) -> DataFrame:
    """Write windows from decoded files, with a manifest in ``_input``. Write nothing if there are no windows."""
    if write_windows(polls.reports(), output, rules, polls.n_rows):
        _write_manifest(polls, files.join(output, "_input"))
    return read_stored_windows(polls.table.sparkSession, output)


def profile_poll_files(spark: SparkSession, poll_files: str, output: str) -> DataFrame:
    """Profile a collector's raw files and return summaries of file sizes and track lengths.

    The profile also includes the file count, the unreadable files, and each column's types and statistics.
    """
    files.require_disjoint_paths(spark, poll_files, output)

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return store(df.coalesce(1), files.join(output, name))

    def summarize(measure: str, df: DataFrame, column: str) -> DataFrame:
        distribution = Distribution(df, column)
        stats = distribution.describe()
        total = F.lit(distribution.total).cast("long").alias("total")
        return stats.select(
            F.lit(measure).alias("measure"), "n", total, *stats.columns[1:]
        )

    with scratch_space(spark):
        polls = PollFiles.read(spark, poll_files)
        reports = polls.reports()
        results = run_concurrently(
            spark,
            lambda: summarize("file_bytes", polls.table, "n_bytes"),
            lambda: summarize(
                "file_rows",
                polls.readable().select(F.size("rows").alias("n_rows")),
                "n_rows",
            ),
            lambda: summarize(
                "sequence_length", count_reports_per_aircraft(reports), "n_reports"
            ),
            lambda: summarize("segment_length", segment_lengths(reports), "n_reports"),
            lambda: _write_manifest(polls, output),
            lambda: write_output("column_types", polls.stored_types()),
            lambda: write_output(
                "column_overview",
                statistics.column_overview(reports.select(*schemas.OBSERVATION.names)),
            ),
            lambda: write_output(
                "column_statistics", statistics.describe_columns(reports)
            ),
        )
        return write_output(
            "summaries", functools.reduce(DataFrame.unionByName, results[:4])
        )


def quick_look(
    spark: SparkSession,
    poll_files: str,
    output: str,
    n_files: int = 10,
    n_aircraft: int = 10,
    seed: int = limits.SEED,
) -> DataFrame:
    """Count a collector's files, write the rows of a random sample of them, and flag a sample of their aircraft.

    Files are counted and sampled by path, and only sampled files are opened. An unreadable or empty file is
    recorded and replaced by the next candidate. Returns the ``sample`` table: each row with its source ``path``,
    its position ``seq`` in that file, the total file count ``n_files``, and whether its aircraft is ``selected``.
    """
    files.require_disjoint_paths(spark, poll_files, output)
    folder = PollFolder(spark, poll_files)
    decoded_batches = []
    has_rows = F.size("rows") > 0

    def find_nonempty_files(paths: list[str]) -> list[str]:
        decoded_batches.append(materialize(folder.decode_some(paths)))
        return [
            path
            for (path,) in decoded_batches[-1].filter(has_rows).select("path").collect()
        ]

    with scratch_space(spark):
        file_names, n_found = materialize_with_metrics(folder.names())
        sampled_files = sample_usable_values(
            file_names, n_files, find_nonempty_files, seed
        )
        decoded = functools.reduce(
            DataFrame.union, decoded_batches, folder.decode_some([])
        )
        unusable = decoded.filter(F.col("path").isin(sampled_files.unusable))
        file_errors = unusable.select(
            "path",
            "n_bytes",
            F.coalesce("error", F.lit("The file has no rows.")).alias("error"),
        )
        store(file_errors, files.join(output, UNUSABLE))

        rows = decoded.filter(F.col("path").isin(sampled_files.usable)).select(
            "path", F.posexplode("rows").alias("seq", "row")
        )
        sampled_aircraft = sample_usable_values(
            rows.select("row.icao24").distinct(), n_aircraft, list, seed
        ).usable
        metadata_columns = F.lit(n_found).cast("long").alias("n_files"), F.col(
            "row.icao24"
        ).isin(sampled_aircraft).alias("selected")
        sample = store(
            rows.select("path", "seq", *metadata_columns, "row.*"),
            files.join(output, SAMPLE),
        )
    shape = {"rows": sample.count(), "columns": len(schemas.OBSERVATION)}
    totals = {
        "files_found": n_found,
        "files_read": len(sampled_files.usable),
        "files_unusable": len(sampled_files.unusable),
    } | shape
    files.write_json(spark, files.join(output, TOTALS_NOTE), totals)
    log.info(
        "Found %(files_found)d files; %(files_read)d give %(rows)d rows of %(columns)d columns.",
        totals,
    )
    return sample


def _write_manifest(polls: PollFiles, manifest_dir: str, **extra_totals: int) -> None:
    store(polls.unreadable(), files.join(manifest_dir, UNREADABLE))
    totals = {
        "files_found": polls.n_found,
        "files_read": polls.n_readable,
        "rows_read": polls.n_rows,
    } | extra_totals
    files.write_json(
        polls.table.sparkSession, files.join(manifest_dir, TOTALS_NOTE), totals
    )


def first_import_id(spark: SparkSession, lake: str) -> int:
    """Return the starting batch id for a lake's imported files, reserving an unused id range on the first import."""
    metadata_path = files.join(lake, "_imports", "batch_ids.json")
    if not (metadata := files.read_json(spark, metadata_path)):
        range_index = F.shiftright(F.shiftright("batch_id", _ID_RANGE_BITS - 1) + 1, 1)
        used_ranges = {
            row[0]
            for row in lake_io.read_stored_reports(spark, lake)
            .select(range_index)
            .distinct()
            .collect()
        }
        if not (
            free_ranges := [
                index
                for index in (*range(16), *range(-15, 0))
                if index not in used_ranges
            ]
        ):
            raise ValueError(
                f"The batch ids of {lake} leave no range free for imported files."
            )
        files.write_json(
            spark,
            metadata_path,
            metadata := {"first_id": free_ranges[0] << _ID_RANGE_BITS},
        )
    return metadata["first_id"]
