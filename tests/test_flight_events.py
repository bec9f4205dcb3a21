"""Compare sequential and spatial searches with brute-force reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import make_edge_case_reports, frame, report, write_tables
from tests.support import assert_same_rows, column, records, run_sql
from wakeline.operators import despike, events, regions
from wakeline.operators.despike import despike_tracks
from wakeline.queries import flight_events, flight_events_sql


def reference_spikes(rows):
    anchors, spikes = {}, set()
    for row in sorted(rows, key=lambda row: (row["ts"], row["batch_id"], row["seq"])):
        if row["alt"] is None or row["velocity"] is None:
            continue
        anchor = anchors.get(row["icao24"], row)
        elapsed_s = max((row["ts"] - anchor["ts"]).total_seconds(), 1)
        violations = [
            reason
            for reason, name, limit in [
                ("altitude", "alt", 100),
                ("velocity", "velocity", 10),
            ]
            if elapsed_s <= 300 and abs(row[name] - anchor[name]) > limit * elapsed_s
        ]
        if violations:
            spikes.add(
                (
                    row["seq"],
                    violations[0],
                    anchor["ts"],
                    anchor["alt"],
                    anchor["velocity"],
                )
            )
        else:
            anchors[row["icao24"]] = row
    return spikes


def make_address_collision_reports(n_rows=500):
    """Simulate two aircraft sharing an address.

    A scan anchored on either aircraft always rejects the other, so speculative anchors can be wrong.
    """
    rng = random.Random(4)
    return [
        report(seq // 3, seq=seq, alt=rng.choice([1000.0, 14000.0]) + rng.random())
        for seq in range(n_rows)
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_reports(5), make_address_collision_reports()],
    ids=["awkward", "two senders"],
)
def test_despiking_matches_sequential_reference(spark, either_size, rows):
    spikes = records(despike_tracks(frame(spark, rows)))
    actual = [
        (r["seq"], r["reason"], r["anchor_ts"], r["anchor_alt"], r["anchor_velocity"])
        for r in spikes
    ]
    assert actual
    assert sorted(actual) == sorted(reference_spikes(rows))


def test_same_second_burst_scans_each_slice_at_most_three_times(
    spark, as_if_huge, monkeypatch
):
    rng = random.Random(3)
    scan_counts = Counter()
    original_scan = despike._scan
    rows = [report(0, seq=seq, alt=rng.uniform(0, 3000)) for seq in range(330)]

    def counting_scan(pending, rules):
        scan_counts.update(set(column(pending, "slice")))
        return original_scan(pending, rules)

    monkeypatch.setattr(despike, "_scan", counting_scan)
    spikes = records(despike_tracks(frame(spark, rows)))
    assert {(r["seq"], r["anchor_alt"]) for r in spikes} == {
        (s[0], s[3]) for s in reference_spikes(rows)
    }
    assert len(scan_counts) >= 12
    assert max(scan_counts.values()) == 3


@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 0, 1, 150]),
            st.integers(0, 5),
            st.sampled_from([1, 1, 2, 33, 34, 99]),
        )
    )
)
def test_short_and_long_rejection_runs_match_reference(runs):
    rows, second = [report(0, seq=0)], 0
    for gap, level, length in runs:
        second += gap
        rows += [
            report(second, seq=len(rows) + i, alt=1000.0 + 70 * level)
            for i in range(length)
        ]
    readings = np.array(
        [(row["batch_id"], row["alt"], row["velocity"]) for row in rows]
    ).T
    accepted = despike._find_accepted_readings(
        readings, np.zeros(len(rows), bool), despike.SpikeRules()
    )
    assert set(np.flatnonzero(~accepted)) == {
        spike[0] for spike in reference_spikes(rows)
    }


def test_report_after_spike_is_not_flagged(spark):
    rows = [
        report(0),
        report(30, alt=9000.0),
        report(60),
        report(61, velocity=111.0),
        report(361, alt=40_000.0),
    ]
    assert [
        (row["seq"], row["reason"])
        for row in records(despike_tracks(frame(spark, rows)), "seq")
    ] == [
        (1, "altitude"),
        (3, "velocity"),
    ]


def test_transient_ground_status_change_is_not_confirmed(spark):
    statuses = [True, True, False, None, False, True, False, False]
    rows = [report(30 * step, on_ground=status) for step, status in enumerate(statuses)]
    transitions = records(events.detect_takeoffs_landings(frame(spark, rows)), "seq")
    assert [(row["movement"], row["confirmed"]) for row in transitions] == [
        ("takeoff", True),
        ("landing", False),
        ("takeoff", False),
    ]


def test_cell_chain_around_globe_is_one_connected_component(spark):
    """The chain crosses tiles of every size diagonally, and its two ends connect only across the antimeridian."""
    grid = regions.Grid(8)
    chain = [
        x * grid.height + 700 + abs(x % 160 - 80)
        for x in range(grid.width)
        if x != 1000
    ]
    poles = [5 * grid.height + 180 * 8, 6 * grid.height]
    labels = regions.label_connected_components(
        spark.createDataFrame([(cell,) for cell in chain + poles], "cell long"), grid
    )
    assert dict(labels.groupBy("patch").count().collect()) == {
        chain[0]: len(chain),
        poles[0]: 1,
        poles[1]: 1,
    }


def test_spatial_queries_match_brute_force_near_pole_and_antimeridian(spark, tmp_path):
    rng = random.Random(6)

    def sample_near_antimeridian(spread):
        return {
            "lat": rng.uniform(-spread, spread),
            "lon": rng.choice([-1, 1]) * (180 - rng.uniform(0, spread)),
        }

    points = [sample_near_antimeridian(spread) for spread in [0.3] * 300 + [8] * 2000]
    points += [
        {"lat": 90 - rng.uniform(0, 0.2), "lon": rng.uniform(-180, 180)}
        for _ in range(300)
    ]
    rows = [
        report(0, icao24=str(i), alt=rng.randrange(-5, 20) * 100.0, **point)
        for i, point in enumerate(points)
    ]
    data_dir = write_tables(tmp_path, reports=rows)
    approaches = flight_events.close_approaches(spark, data_dir)
    assert approaches.count() > 1000
    assert_same_rows(approaches, run_sql(flight_events_sql.CLOSE_APPROACHES, data_dir))
    assert_same_rows(
        flight_events.coverage_regions(spark, data_dir),
        run_sql(flight_events_sql.COVERAGE_REGIONS, data_dir),
    )
