"""Tests for flight legs and route aggregates against hand-computed results."""

from tests.builders import at, frame, report
from tests.support import records
from wakeline.operators.legs import build_flight_legs
from wakeline.operators.routes import ROUTE_KEY, route_traffic

HOME = {"lon": 20.0, "lat": 10.0}
AWAY = {"lon": -0.5, "lat": 45.0}
FIELD = {"lon": 100.0, "lat": 0.0}
HOME_CELL = (1280, 640)
AWAY_CELL = (-32, 2880)
NOWHERE = (None, None)


def takeoff(second, location, icao24):
    """Return two ground reports at ``location``, then two airborne reports far from it starting at ``second``."""
    ground = [
        report(second - offset, icao24=icao24, on_ground=True, **location)
        for offset in (20, 10)
    ]
    return ground + [
        report(second + offset, icao24=icao24, lat=60.0) for offset in (0, 10)
    ]


def landing(second, location, icao24):
    airborne = [report(second - offset, icao24=icao24, lat=60.0) for offset in (20, 10)]
    return airborne + [
        report(second + offset, icao24=icao24, on_ground=True, **location)
        for offset in (0, 10)
    ]


def test_pairs_takeoffs_with_landings_unless_separated_by_long_gap(spark, either_size):
    spurious_ground_report = report(1000, icao24="paired", on_ground=True, lat=70.0)
    rows = takeoff(0, HOME, "paired") + [
        report(990, icao24="paired"),
        spurious_ground_report,
        report(1010, icao24="paired"),
    ]
    rows += landing(1010 + 3600 + 20, AWAY, "paired")
    rows += takeoff(0, AWAY, "silent") + [report(2000, icao24="silent", on_ground=None)]
    rows += landing(10 + 3601 + 20, HOME, "silent")
    rows += (
        takeoff(0, HOME, "twice")
        + takeoff(1000, FIELD, "twice")
        + landing(1200, HOME, "twice")
    )
    legs = [
        tuple(leg.values())[2:]
        for leg in records(build_flight_legs(frame(spark, rows)), "seq")
    ]
    assert legs == [
        ("paired", at(0), at(4630), 4630, *HOME_CELL, *AWAY_CELL),
        ("silent", at(0), None, None, *AWAY_CELL, *NOWHERE),
        ("silent", None, at(3631), None, *NOWHERE, *HOME_CELL),
        ("twice", at(0), None, None, *HOME_CELL, *NOWHERE),
        ("twice", at(1000), at(1200), 200, *NOWHERE, *HOME_CELL),
    ]


def test_routes_are_directional_and_include_incomplete_legs(spark, either_size):
    def make_leg(icao24, start, duration, origin, destination):
        return (
            icao24,
            at(start),
            duration and at(start + duration),
            duration,
            *origin,
            *destination,
        )

    rows = [
        make_leg(f"plane{i % 3}", i, 600 + 10 * i, HOME_CELL, AWAY_CELL)
        for i in range(100)
    ]
    rows += [make_leg("back", 5, 700, AWAY_CELL, HOME_CELL)] + [
        make_leg("lost", 7, None, HOME_CELL, NOWHERE)
    ] * 2
    route_key_ddl = ", ".join(f"{name} long" for name in ROUTE_KEY)
    schema = f"icao24 string, takeoff_ts timestamp, landing_ts timestamp, duration_s long, {route_key_ddl}"
    routes = records(route_traffic(spark.createDataFrame(rows, schema)), "n_legs")
    assert [tuple(route.values()) for route in routes] == [
        (*AWAY_CELL, *HOME_CELL, 1, 1, at(5), at(705), 1, 700, 700, 700),
        (*HOME_CELL, *NOWHERE, 2, 1, at(7), at(7), 0, None, None, None),
        (*HOME_CELL, *AWAY_CELL, 100, 3, at(0), at(1689), 100, 847.5, 1095, 1342.5),
    ]
