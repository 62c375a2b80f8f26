"""Schemas of the input tables and the lake table, as mappings from column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

RAW_TRIPS: Schema = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "source_file": "string",
    "load_date": "date",
}

REISSUED_TRIPS: Schema = {
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "vendorid": "smallint",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "payment_type": "string",
    "fare_amount": "decimal(10,2)",
    "extra": "decimal(10,2)",
    "mta_tax": "decimal(10,2)",
    "tip_amount": "decimal(10,2)",
    "tolls_amount": "decimal(10,2)",
    "improvement_surcharge": "decimal(10,2)",
    "congestion_surcharge": "decimal(10,2)",
    "cordon_fee": "decimal(10,2)",
    "total_amount": "decimal(10,2)",
    "source_file": "string",
    "load_date": "date",
}

LAKE_TRIPS: Schema = {
    "vendor_id": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}

# Ingestion metadata: the source file and load date of each trip.
DELIVERY_METADATA: Schema = {"source_file": "string", "load_date": "date"}

TRIP_MESSAGES: Schema = {
    "msg_offset": "bigint",
    "msg_partition": "int",
    "msg_time": "timestamp_ntz",
    "msg_key": "string",
    "payload": "string",
}

TAXI_ZONES: Schema = {
    "locationid": "bigint",
    "borough": "string",
    "zonename": "string",
    "service_zone": "string",
}

ZONE_CSV: Schema = {"line_no": "bigint", "csv_line": "string"}

SUITE_RULES: Schema = {
    "rule_id": "bigint",
    "suite_name": "string",
    "rule_kind": "string",
    "target_column": "string",
    "min_value": "double",
    "max_value": "double",
    "allowed": "array<double>",
    "mostly": "double",
    "severity": "string",
}

RUN_EVENTS: Schema = {
    "run_id": "string",
    "parent_run_id": "string",
    "job_namespace": "string",
    "job_name": "string",
    "producer": "string",
    "event_type": "string",
    "event_time": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "inputs": "array<string>",
    "outputs": "array<struct<dataset:string,row_count:bigint>>",
    "error_message": "string",
}

COLUMN_EDGES: Schema = {
    "job_namespace": "string",
    "job_name": "string",
    "src_dataset": "string",
    "src_column": "string",
    "dst_dataset": "string",
    "dst_column": "string",
}

TEST_LOG: Schema = {
    "run_at": "timestamp_ntz",
    "model_name": "string",
    "test_name": "string",
    "status": "string",
    "failures": "bigint",
}

INPUT_TABLES: Mapping[str, Schema] = {
    "raw_trips": RAW_TRIPS,
    "reissued_trips": REISSUED_TRIPS,
    "trip_messages": TRIP_MESSAGES,
    "taxi_zones": TAXI_ZONES,
    "zone_csv": ZONE_CSV,
    "suite_rules": SUITE_RULES,
    "run_events": RUN_EVENTS,
    "column_edges": COLUMN_EDGES,
    "test_log": TEST_LOG,
}


def select_schema(schema: Schema, *columns: str) -> Schema:
    """Return a schema with only the given columns, in the given order."""
    return {name: schema[name] for name in columns}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}" for name, data_type in schema.items()
    )
