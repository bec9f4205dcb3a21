"""Table schemas, key columns and column orderings shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# (batch_id, seq) uniquely identifies a report by its source poll and its position within that poll.
REPORT_ID = ("batch_id", "seq")
MESSAGE_KEY = ("icao24", "ts")
TRACK_ORDER = ("ts", *REPORT_ID)
ARRIVAL_ORDER = ("snapshot_time", *REPORT_ID)
SEGMENT_KEY = ("icao24", "segment_id")
WINDOW_KEY = (*SEGMENT_KEY, "window_idx")

RATES = ("acceleration", "turn_rate", "vertical_rate")
MEASUREMENTS = ("lat", "lon", "alt", "velocity", "true_track", *RATES, "category")
GRID_FEATURES = (*MEASUREMENTS, "time_diff")
DELTAS = ("delta_velocity", "delta_alt", "delta_heading")
STEP_FEATURES = (*GRID_FEATURES, *DELTAS)
MODEL_FEATURES = tuple(
    name for name in STEP_FEATURES if name not in ("lat", "lon", "time_diff")
)

STATE_VECTOR = struct(
    icao24=STRING,
    callsign=STRING,
    time_position=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    velocity=DOUBLE,
    true_track=DOUBLE,
    on_ground=BOOLEAN,
    category=INT,
)
SNAPSHOT = struct(poll_id=LONG, snapshot_time=LONG, states=ArrayType(STATE_VECTOR))
FEED_RESPONSE = struct(
    response_id=LONG, received_at=TIMESTAMP, http_status=INT, body=STRING
)
FEED_BODY = struct(time=LONG, states=ArrayType(STATE_VECTOR))

OBSERVATION = struct(
    ts=TIMESTAMP,
    icao24=STRING,
    callsign=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    alt=DOUBLE,
    velocity=DOUBLE,
    true_track=DOUBLE,
    acceleration=DOUBLE,
    turn_rate=DOUBLE,
    vertical_rate=DOUBLE,
    on_ground=BOOLEAN,
    category=INT,
)
REPORT = struct(struct(batch_id=LONG, seq=INT, snapshot_time=LONG), OBSERVATION)

STEP = struct(**dict.fromkeys(STEP_FEATURES, DOUBLE))
WINDOW = struct(
    icao24=STRING,
    segment_id=LONG,
    window_idx=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    steps=ArrayType(STEP),
)
SCALER = struct(feature=STRING, feature_idx=INT, n=LONG, mean=DOUBLE, scale=DOUBLE)
WATCHLIST = struct(icao24=STRING, added_at=TIMESTAMP, remark=STRING)


def report_subschema(*names: str) -> StructType:
    """Return a schema with the named ``REPORT`` fields, in the given order."""
    return StructType([REPORT[name] for name in names])
