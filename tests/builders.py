"""Builders for small synthetic test tables. Row builders return defaults that tests override by keyword."""

import json
from datetime import date, datetime, timedelta

from tripmart.operators import models
from tripmart.schemas import RAW_TRIPS, TAXI_ZONES
from tripmart.sources.inputs import create_dataframe

NAN = float("nan")

ZONES = [
    {
        "locationid": 132,
        "borough": "Harbour",
        "zonename": "Airfield",
        "service_zone": "Airfields",
    },
    {
        "locationid": 236,
        "borough": "Old Town",
        "zonename": "King's Côte/East",
        "service_zone": "Core",
    },
    {"locationid": 264, "borough": "Unknown", "zonename": "N/A", "service_zone": None},
]


def parse_timestamp(text):
    """Parse an ISO timestamp. The date defaults to 2023-01-15 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2023-01-15 {text}")


def table(spark, schema, records):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_dataframe(
        spark, ([record.get(name) for name in schema] for record in records), schema
    )


def raw_trip(pickup="10:00:00", dropoff=None, **changes):
    """Build a valid five-mile trip record. The dropoff defaults to 30 minutes after pickup."""
    pickup_time = parse_timestamp(pickup)
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": (
            parse_timestamp(dropoff) if dropoff else pickup_time + timedelta(minutes=30)
        ),
        "passenger_count": 1.0,
        "trip_distance": 5.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 132,
        "dolocationid": 236,
        "payment_type": 1,
        "fare_amount": 20.0,
        "tip_amount": 5.0,
        "total_amount": 25.0,
        "source_file": "week_1",
        "load_date": date(2023, 1, 16),
        **changes,
    }


def raw_trips(spark, *trips):
    return table(spark, RAW_TRIPS, trips)


def make_zones_df(spark, zones=ZONES):
    return table(spark, TAXI_ZONES, zones)


def zones(spark):
    return models.stage_zones(make_zones_df(spark))


def make_fact_df(spark, *trips, keep=()):
    """Build the trip fact table from raw trip records."""
    staged_df = models.stage_trips(raw_trips(spark, *trips), keep)
    return models.trip_fact(models.enrich_trips(staged_df, zones(spark)), keep)


def make_payload(**changes):
    """Build the JSON payload of a valid trip message."""
    fields = {
        "event_id": "ev-1",
        "vendor_id": 1,
        "pickup_datetime": "2023-01-15 10:00:00",
        "dropoff_datetime": "2023-01-15 10:30:00",
        "passenger_count": 1,
        "trip_distance": 5.0,
        "pu_location_id": 132,
        "do_location_id": 236,
        "payment_type": 1,
        "fare_amount": 20.0,
        "tip_amount": 5.0,
        "total_amount": 25.0,
    }
    return json.dumps({**fields, **changes}, ensure_ascii=False)


def make_message(offset, payload=make_payload(), time="10:31:00", partition=0):
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "msg_time": parse_timestamp(time),
        "payload": payload,
    }


def make_lineage_event(
    run_id, event_type, time, inputs=(), outputs=(), job="build", **changes
):
    """Build a lineage event. Each output is a dataset name or a (name, row count) tuple."""
    output_counts = [
        (output, None) if isinstance(output, str) else output for output in outputs
    ]
    return {
        "run_id": run_id,
        "job_namespace": "made_up",
        "job_name": job,
        "producer": "modeller",
        "event_type": event_type,
        "event_time": parse_timestamp(time),
        "received_at": parse_timestamp(time),
        "inputs": list(inputs),
        "outputs": [
            {"dataset": name, "row_count": count} for name, count in output_counts
        ],
        **changes,
    }


def result(time, status, failures=0, model="fact", test="not_null_fare"):
    """Build a record for the test results log."""
    return {
        "run_at": parse_timestamp(time),
        "model_name": model,
        "test_name": test,
        "status": status,
        "failures": failures,
    }
