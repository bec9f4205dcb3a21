"""Connected components of grid cells, used to find receiver coverage regions and airfields.

Cells are first merged within square tiles. Only cells on a tile's boundary can connect to other tiles,
so only those are passed to the next, much larger tile, until one tile spans the globe. This takes two or
three iterations regardless of component diameter, and the grid geometry bounds the size of every group.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import is_valid_coordinate
from wakeline.operators.cuts import target_parallelism
from wakeline.operators.joins import broadcast_if_small
from wakeline.workspace import materialize

_MAX_INITIAL_TILE_SIZE = 1024
_TILE_GROWTH = 24
_MERGED_TILE_SCHEMA = "cell long, was long, patch long"
# Together with their opposites, these offsets cover all eight neighbours (8-connectivity).
_NEIGHBOUR_OFFSETS = ((1, -1), (1, 0), (1, 1), (0, 1))


@dataclass(frozen=True)
class Grid:
    """A lat/lon grid with cell IDs increasing west to east and, within a column, south to north."""

    cells_per_degree: int

    @property
    def width(self) -> int:
        return 360 * self.cells_per_degree

    @property
    def height(self) -> int:
        """Number of rows from pole to pole, plus a padding row so that one column does not wrap into the next."""
        return 180 * self.cells_per_degree + 2

    def cell(self, lat: Column, lon: Column) -> Column:
        """Return the cell ID for a position, or null if it is outside the grid."""
        scale = self.cells_per_degree
        cell_id = (
            (F.floor(lon * scale) + 180 * scale) * self.height
            + F.floor(lat * scale)
            + 90 * scale
        )
        return F.when(_is_on_grid(lat, lon), cell_id)

    def locate(self, reports: DataFrame) -> DataFrame:
        """Filter to reports within the grid and add their ``cell`` ID."""
        position = F.col("lat"), F.col("lon")
        return reports.filter(_is_on_grid(*position)).withColumn(
            "cell", self.cell(*position)
        )

    def column_and_row(self, cell_col: str) -> tuple[Column, Column]:
        """Return a cell's column and row indices, relative to the south-west corner."""
        return F.floor(F.col(cell_col) / self.height), F.col(cell_col) % self.height

    def coordinates(self, cell_col: str, prefix: str = "") -> list[Column]:
        """Return ``lon_cell`` and ``lat_cell``, relative to the prime meridian and the equator."""
        column, row = self.column_and_row(cell_col)
        return [
            (column - 180 * self.cells_per_degree)
            .cast("int")
            .alias(f"{prefix}lon_cell"),
            (row - 90 * self.cells_per_degree).cast("int").alias(f"{prefix}lat_cell"),
        ]


AIRFIELD_GRID = Grid(64)


def _is_on_grid(lat: Column, lon: Column) -> Column:
    return is_valid_coordinate(lat, lon) & (lon < 180)


def label_connected_components(cells: DataFrame, grid: Grid) -> DataFrame:
    """Label each distinct ``cell`` with ``patch``, the minimum cell ID in its component. Wraps at the antimeridian."""
    width, height = grid.width, grid.height
    column, row = grid.column_and_row("cell")

    def merge_within_tiles(df: DataFrame, size: int) -> DataFrame:
        tiled = df.select(
            "cell",
            "patch",
            (F.floor(column / size) * height + F.floor(row / size)).alias("tile"),
        )
        tiles = tiled.repartition(
            target_parallelism(cells.sparkSession), "tile"
        ).groupBy("tile")
        return materialize(
            tiles.applyInArrow(
                lambda tile: _merge_tile(tile, width, height), _MERGED_TILE_SCHEMA
            )
        )

    tile_size = min(math.ceil(width / _TILE_GROWTH), _MAX_INITIAL_TILE_SIZE)
    labels = boundary = merge_within_tiles(
        cells.withColumn("patch", F.col("cell")), tile_size
    ).drop("was")
    while tile_size < width:
        on_edge = (
            (column % tile_size).isin(0, tile_size - 1)
            | (row % tile_size).isin(0, tile_size - 1)
            | (column == width - 1)
        )
        tile_size *= _TILE_GROWTH
        boundary = merge_within_tiles(boundary.filter(on_edge), tile_size)
        label_mapping = boundary.select(
            F.col("was").alias("patch"), F.col("patch").alias("merged")
        ).distinct()
        labels = labels.join(
            broadcast_if_small(label_mapping, boundary.count()), "patch", "left"
        )
        labels = labels.select("cell", F.coalesce("merged", "patch").alias("patch"))
    return labels


def _merge_tile(tile: pa.Table, width: int, height: int) -> pa.Table:
    """Merge adjacent components with union-find: link each root to its smallest neighbour, compress paths, repeat."""
    tile = tile.sort_by("cell")
    cells = tile["cell"].to_numpy()
    labels, label_idx = np.unique(tile["patch"].to_numpy(), return_inverse=True)
    edges = []
    for dx, dy in _NEIGHBOUR_OFFSETS:
        neighbours = (cells // height + dx) % width * height + cells % height + dy
        neighbour_idx = np.searchsorted(cells, neighbours).clip(max=len(cells) - 1)
        edges.append(
            np.stack([label_idx, label_idx[neighbour_idx]])[
                :, cells[neighbour_idx] == neighbours
            ]
        )
    edges = np.concatenate(edges, axis=1)

    parent = np.arange(len(labels))
    while np.any(parent[edges[0]] != parent[edges[1]]):
        edge_roots = parent[edges]
        np.minimum.at(parent, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while np.any(parent[parent] != parent):
            parent = parent[parent]
    return pa.table(
        {"cell": cells, "was": tile["patch"], "patch": labels[parent[label_idx]]}
    )


def find_coverage_regions(reports: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Return each cell that has reports, along with its connected coverage region."""
    grid = Grid(cells_per_degree)
    cells = materialize(
        grid.locate(reports).groupBy("cell").agg(F.count("*").alias("n_reports"))
    )
    labelled = cells.join(label_connected_components(cells, grid), "cell")
    regions = labelled.groupBy("patch").agg(
        F.count("*").alias("region_cells"), F.sum("n_reports").alias("region_reports")
    )
    return labelled.join(broadcast_if_small(regions, cells.count()), "patch").select(
        *grid.coordinates("cell"),
        "n_reports",
        *grid.coordinates("patch", "region_"),
        "region_cells",
        "region_reports",
    )


def ground_visits(reports: DataFrame, grid: Grid = AIRFIELD_GRID) -> DataFrame:
    """Aggregate on-ground reports by cell and aircraft into a report count, altitude sum and altitude count."""
    visits = grid.locate(reports.filter("on_ground")).groupBy("cell", "icao24")
    return visits.agg(
        F.count("*").alias("n"),
        F.sum("alt").alias("alt"),
        F.count("alt").alias("n_alt"),
    )


def find_airfield_cells(
    visits: DataFrame, grid: Grid = AIRFIELD_GRID, min_aircraft: int = 2
) -> DataFrame:
    """Return each ``cell`` with ground visits from at least ``min_aircraft`` aircraft, and its ``patch`` label."""
    return label_connected_components(
        visits.groupBy("cell").count().filter(F.col("count") >= min_aircraft), grid
    )


def discover_airfields(
    reports: DataFrame,
    cells_per_degree: int = AIRFIELD_GRID.cells_per_degree,
    min_aircraft: int = 2,
) -> DataFrame:
    """Detect airfields as connected cells that each saw enough aircraft on the ground, and aggregate their traffic."""
    grid = Grid(cells_per_degree)
    visits = materialize(ground_visits(reports, grid))
    labels = materialize(find_airfield_cells(visits, grid, min_aircraft))
    airfields = visits.join(broadcast_if_small(labels), "cell").groupBy(
        *grid.coordinates("patch")
    )
    return airfields.agg(
        F.count_distinct("cell").alias("n_cells"),
        F.sum("n").alias("n_reports"),
        F.count_distinct("icao24").alias("n_aircraft"),
        F.try_divide(F.sum("alt"), F.sum("n_alt")).alias("mean_alt"),
    )
