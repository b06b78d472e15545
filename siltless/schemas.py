"""Schema definitions for the input tables and the published tables that share their columns."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


RAW_TRANSACTIONS_SCHEMA = columns(
    id=TEXT,
    name=TEXT,
    company_id=TEXT,
    amount=TEXT,
    status=TEXT,
    created_at=TEXT,
    paid_at=TEXT,
)
TRANSACTIONS_SCHEMA = columns(
    id=TEXT,
    name=TEXT,
    company_id=TEXT,
    amount=DOUBLE,
    status=TEXT,
    created_at=DATE,
    paid_at=DATE,
)
TRANSACTION_UPDATES_SCHEMA = concat_schemas(
    columns(
        record_id=LONG,
        batch_id=LONG,
        received_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
    ),
    RAW_TRANSACTIONS_SCHEMA,
)
TRANSACTION_FILES_SCHEMA = columns(
    file_id=LONG, file_name=TEXT, arrived_at=TIMESTAMP_NTZ, content=TEXT
)

COMPANY_FIELDS = columns(name=TEXT, parent_company_id=TEXT, sector=TEXT, territory=TEXT)
COMPANIES_SCHEMA = concat_schemas(
    columns(company_id=TEXT), COMPANY_FIELDS, columns(updated_at=TIMESTAMP_NTZ)
)
COMPANY_CHANGES_SCHEMA = columns(
    change_id=LONG,
    company_id=TEXT,
    op=TEXT,
    changed_at=TIMESTAMP_NTZ,
    before_row=COMPANY_FIELDS,
    after_row=COMPANY_FIELDS,
)

STATION_SNAPSHOTS_SCHEMA = columns(
    snapshot_id=LONG, feed_id=LONG, fetched_at=TIMESTAMP_NTZ, payload=TEXT
)
STATION_FIELDS = columns(
    station_id=TEXT,
    num_bikes_available=INT,
    num_bikes_disabled=INT,
    num_docks_available=INT,
    num_docks_disabled=INT,
    is_installed=BOOLEAN,
    is_renting=BOOLEAN,
    is_returning=BOOLEAN,
    is_charging=BOOLEAN,
    eightd_has_available_keys=BOOLEAN,
    last_reported=TIMESTAMP_NTZ,
)
STATION_HISTORY_SCHEMA = concat_schemas(
    STATION_FIELDS, columns(snapshot_ts=TIMESTAMP_NTZ, dt=TEXT)
)

INPUT_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTIONS_SCHEMA,
    "transaction_updates": TRANSACTION_UPDATES_SCHEMA,
    "transaction_files": TRANSACTION_FILES_SCHEMA,
    "companies": COMPANIES_SCHEMA,
    "company_changes": COMPANY_CHANGES_SCHEMA,
    "station_snapshots": STATION_SNAPSHOTS_SCHEMA,
    "station_archive": STATION_HISTORY_SCHEMA,
}
