"""The collector makes one Python call per state entry, so a backlog must not create an entry per aircraft."""

import pytest

from tests.builders import make_snapshot, vector, write_file
from wakeline import schemas
from wakeline.sources.lake import read_reports
from wakeline.streaming import collector

pytestmark = pytest.mark.usefixtures("few_state_stores")


def test_large_fleet_is_deduplicated_per_aircraft_with_bounded_state_entries(
    spark, tmp_path
):
    feed, lake, checkpoint = (
        tmp_path / name for name in ("feed", "lake", "checkpoint")
    )
    for second, n_aircraft in ((10, 6000), (40, 7000)):
        poll = make_snapshot(
            second, [vector(5, icao24=f"{i:06x}") for i in range(n_aircraft)]
        )
        write_file(feed / f"{second}.parquet", [poll], schemas.SNAPSHOT)
        (
            query := collector.start_collector(spark, feed, lake, checkpoint)
        ).awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal <= 4096
    assert dict(read_reports(spark, lake).groupBy("batch_id").count().collect()) == {
        10: 6000,
        40: 1000,
    }
