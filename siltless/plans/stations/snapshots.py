"""Parse raw JSON snapshots into typed station readings without shuffling the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    posexplode_outer,
    to_date,
    to_json,
    when,
    zeroifnull,
)

from siltless.functions.times import valid_epoch_or_null, from_epoch
from siltless.functions.variants import as_strict_integer
from siltless.operators import cleaning
from siltless.operators.skew import repartition_documents
from siltless.schemas import (
    INT,
    LONG,
    STATION_FIELDS,
    STATION_HISTORY_SCHEMA,
    columns,
    concat_schemas,
)
from siltless.sources.json import extract_json

ACCEPTED = "accepted"

READINGS = concat_schemas(
    columns(snapshot_id=LONG, feed_id=LONG, position=INT), STATION_HISTORY_SCHEMA
)

# Station fields, grouped by how the feed encodes them.
VALUE_TYPES = {
    "station_id": "string",
    "num_bikes_available": "int",
    "num_bikes_disabled": "int",
    "num_docks_available": "int",
    "num_docks_disabled": "int",
    "last_reported": "bigint",
}
INTEGER_FLAGS = ("is_installed", "is_renting", "is_returning")
BOOLEAN_FLAGS = ("is_charging", "eightd_has_available_keys")

# Known station fields only, read as variants to preserve their original JSON types.
_STATION_VARIANT_SCHEMA = (
    "struct<" + ", ".join(f"{name} variant" for name in STATION_FIELDS.names) + ">"
)
_PAYLOAD_SCHEMA = (
    f"last_updated variant, data struct<stations array<{_STATION_VARIANT_SCHEMA}>>"
)


def parse_snapshots(
    snapshots: DataFrame, station_type: str = _STATION_VARIANT_SCHEMA
) -> DataFrame:
    """Parse each payload into ``last_updated``, ``stations``, ``station_count`` and ``verdict``."""
    field_specs = {
        "last_updated": ("last_updated", "variant"),
        "stations": ("data.stations", f"array<{station_type}>"),
    }
    validation_result = (
        when(~col("is_readable"), "unreadable")
        .when(col("station_count") == 0, "no_stations")
        .when(isnull("last_updated"), "no_time")
        .otherwise(ACCEPTED)
    )
    return (
        extract_json(
            repartition_documents(snapshots, "snapshot_id"),
            "payload",
            field_specs,
            _PAYLOAD_SCHEMA,
        )
        .withColumn(
            "last_updated", valid_epoch_or_null(as_strict_integer(col("last_updated")))
        )
        .withColumn("station_count", zeroifnull(array_size("stations")))
        .withColumn("verdict", validation_result)
        .drop("is_readable")
    )


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Validate like ``parse_snapshots``, but only count stations to avoid the conversion cost."""
    return parse_snapshots(snapshots, station_type="boolean").drop("stations")


def add_snapshot_time(parsed: DataFrame) -> DataFrame:
    """Add the feed timestamp as ``snapshot_ts`` and its UTC date as ``dt``."""
    with_timestamp = parsed.withColumn("snapshot_ts", from_epoch(col("last_updated")))
    return with_timestamp.withColumn("dt", to_date("snapshot_ts").cast("string"))


def flatten_stations(parsed: DataFrame) -> DataFrame:
    """Explode to one row per ``station``; a rejected snapshot yields one with null ``position``."""
    stations = when(col("verdict") == ACCEPTED, col("stations"))
    exploded = parsed.select(
        "*", posexplode_outer(stations).alias("position", "station")
    )
    return exploded.drop("stations")


def cast_station_fields(exploded: DataFrame) -> DataFrame:
    """Unpack and cast ``station`` fields (null on failure) and set ``defect`` on invalid rows."""
    rejection_reason = (
        when(isnull("station_id"), "no_station_id")
        .when(isnull("last_reported"), "no_last_reported")
        .when(coalesce("num_bikes_available", lit(-1)) < 0, "bad_bikes_available")
        .when(coalesce("num_docks_available", lit(-1)) < 0, "bad_docks_available")
    )
    return (
        exploded.select("*", "station.*")
        .drop("station")
        .transform(cleaning.cast_lenient, VALUE_TYPES)
        .transform(cleaning.int_flags_to_boolean, INTEGER_FLAGS)
        .transform(cleaning.optional_flags_to_boolean, BOOLEAN_FLAGS)
        .transform(cleaning.epoch_to_timestamp, "last_reported")
        .withColumn("defect", rejection_reason)
    )


def extract_station_elements(snapshots: DataFrame) -> DataFrame:
    """Extract, cast and validate station elements, with a placeholder row per rejected snapshot."""
    return cast_station_fields(
        flatten_stations(add_snapshot_time(parse_snapshots(snapshots)))
    )


def filter_valid_readings(elements: DataFrame) -> DataFrame:
    """Keep elements with an id, a timestamp and non-negative available bike and dock counts."""
    return cleaning.filter_without_pushdown(elements, isnull("defect")).select(
        *READINGS.names
    )


def readings(snapshots: DataFrame) -> DataFrame:
    """Return valid readings from all accepted snapshots, including duplicates."""
    return filter_valid_readings(extract_station_elements(snapshots))


def get_rejected_elements(snapshots: DataFrame) -> DataFrame:
    """Return invalid station elements from accepted snapshots, with their full JSON."""
    raw_station = col("station")
    elements = cast_station_fields(
        flatten_stations(
            parse_snapshots(snapshots, station_type="variant")
        ).withColumns(
            {
                "element": raw_station,
                "station": raw_station.try_cast(_STATION_VARIANT_SCHEMA),
            }
        )
    )
    return cleaning.drop_null_keys(elements, ["position", "defect"]).select(
        "snapshot_id",
        "position",
        "station_id",
        col("defect").alias("reason"),
        to_json("element").alias("element"),
    )
