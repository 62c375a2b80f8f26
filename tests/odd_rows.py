"""Edge-case rows for each input table. All are synthetic, and many are deliberately malformed."""

from datetime import date
from decimal import Decimal

from tests.builders import (
    NAN,
    make_lineage_event,
    make_message,
    make_payload,
    raw_trip,
    result,
)


def make_reissued_trip(load_date, **overrides):
    amounts = {
        "fare_amount": Decimal("20.10"),
        "tip_amount": None,
        "total_amount": Decimal("25.30"),
    }
    return (
        raw_trip(
            passenger_count=1,
            ratecodeid=1,
            payment_type="1",
            load_date=load_date,
            **amounts,
        )
        | overrides
    )


def make_column_edge(source, target):
    field_names = ("src_dataset", "src_column", "dst_dataset", "dst_column")
    return {
        "job_namespace": "made_up",
        "job_name": "build",
        **dict(zip(field_names, (*source, *target))),
    }


def make_rule(rule_id, kind, column, **options):
    return {
        "rule_id": rule_id,
        "suite_name": "made_up",
        "rule_kind": kind,
        "target_column": column,
        **options,
    }


RAW_TRIPS = [
    *[raw_trip()] * 3,
    raw_trip(source_file="week_2"),
    {"source_file": "", "load_date": date(2023, 1, 16)},
    raw_trip("10:00:59.999999", "10:01:00"),
    raw_trip("10:00:30.250000", "10:00:30.100000"),
    raw_trip("2023-03-12 01:50:00", "2023-03-12 02:40:00"),
    raw_trip("2023-03-12 02:30:00", "2023-03-12 03:10:00", vendorid=None),
    raw_trip("1969-12-31 23:59:30", "1970-01-01 00:00:10"),
    raw_trip(
        "2023-07-01 00:00:00", fare_amount=None, tip_amount=None, payment_type=None
    ),
    raw_trip(
        fare_amount=NAN,
        tip_amount=NAN,
        passenger_count=NAN,
        ratecodeid=NAN,
        extra=NAN,
        airport_fee=NAN,
    ),
    raw_trip(total_amount=NAN),
    raw_trip(trip_distance=NAN),
    raw_trip(trip_distance=-0.0, fare_amount=-0.0, tip_amount=0.0),
    raw_trip(passenger_count=10.9, ratecodeid=1.5, store_and_fwd_flag=""),
    raw_trip(passenger_count=1e12, ratecodeid=1e7, store_and_fwd_flag="y "),
    raw_trip(pulocationid=2**40, dolocationid=-1, fare_amount=100.0, tip_amount=20.0),
    raw_trip(
        pulocationid=9001, dolocationid=9001, fare_amount=4.999, total_amount=0.001
    ),
    raw_trip(
        pulocationid=None,
        dolocationid=None,
        source_file="Ünïcode/file=1 *",
        load_date=date(2023, 5, 1),
    ),
]

REISSUED_TRIPS = [
    *(
        make_reissued_trip(date(2023, 4, 17), payment_type=code)
        for code in (" 2 ", "+1", "1.0", "٣", "99999999999")
    ),
    make_reissued_trip(date(2023, 4, 10), passenger_count=12),
    make_reissued_trip(
        date(2023, 4, 24), source_file="never_delivered", total_amount=None
    ),
]

PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    f"[{make_payload()}]",
    f"{make_payload()} trailing",
    f"{make_payload()},{make_payload()}",
    f" {make_payload()}\n",
    make_payload()[:-1],
    make_payload().replace('"', "'"),
    make_payload(event_id=7),
    make_payload(event_id="EV-1 "),
    make_payload(event_id=None, vendor_id="1", passenger_count=1.5, payment_type=True),
    make_payload(vendor_id=2**31, pu_location_id=2**40, do_location_id=[1]),
    make_payload(total_amount="25.0"),
    make_payload(trip_distance=-1),
    make_payload(fare_amount={"amount": 20}, tip_amount=5),
    make_payload(pickup_datetime="2023-02-30 10:00:00"),
    make_payload(pickup_datetime="2023-01-15T10:00:00"),
    make_payload(pickup_datetime="2023-01-15 24:00:00"),
    make_payload(dropoff_datetime=20230115),
    make_payload(
        pickup_datetime="2023-03-12 02:30:00", dropoff_datetime="2023-03-12 03:10:00"
    ),
    make_payload(meter={"total_amount": 0}, note="línea\nnext \U0001f695"),
]

TRIP_MESSAGES = [
    *(
        make_message(offset, payload, partition=99)
        for offset, payload in enumerate(PAYLOADS)
    ),
    *[make_message(2**40, partition=99)] * 2,
    make_message(
        -3, make_payload(tip_amount=None), "2023-03-12 02:30:00", partition=99
    ),
]

RUN_EVENTS = [
    make_lineage_event(
        "a",
        "COMPLETE",
        "11:00:00",
        ["core.lake_trips", None, "core.lake_trips"],
        [("ring.1", 0), (None, 5)],
    ),
    make_lineage_event(
        "b",
        "COMPLETE",
        "11:00:00",
        ["ring.1", "ring.2"],
        [("ring.2", 100), ("ring.2", 105)],
    ),
    make_lineage_event(
        "c", "COMPLETE", "10:59:59", ["ring.2"], ["ring.3", "Ring.3"], job="other"
    ),
    make_lineage_event(
        "d",
        "COMPLETE",
        "12:00:00",
        ["ring.3"],
        [("ring.1", 7)],
        job="other",
        parent_run_id="lost",
    ),
    make_lineage_event("d", "FAIL", "12:00:00", job="other", parent_run_id="lost"),
    make_lineage_event("e", "COMPLETE", "13:00:00") | {"inputs": None, "outputs": None},
    make_lineage_event("e", "START", "13:00:00.500000"),
    make_lineage_event("f", "COMPLETE", "12:30:00", ["é"], ["\U0001f695"])
    | {"outputs": [None, {"dataset": "\uff5e"}]},
    make_lineage_event("g", None, "2023-03-12 02:30:00"),
    make_lineage_event("g", "complete", "2023-03-12 02:30:00"),
]

COLUMN_EDGES = [
    make_column_edge(("raw", "fare"), ("ring.1", "fare")),
    make_column_edge(("ring.1", "fare"), ("ring.2", "fare")),
    make_column_edge(("ring.2", "fare"), ("ring.1", "fare")),
    make_column_edge(("closed", "a"), ("closed", "b")),
    make_column_edge(("closed", "b"), ("closed", "a")),
    make_column_edge(("a.b", "c"), ("a", "b.c")),
    make_column_edge(("raw", "fare"), ("raw", "fare")),
    make_column_edge(("raw", None), ("ring.1", "tip")),
]

TEST_LOG = [
    result("11:00:00", "fail", 0, "ring.2"),
    result("11:00:00", "pass", 0, "ring.2"),
    result("10:00:00", "fail", 9, "ring.2"),
    *[result("09:00:00", "fail", 2, "nobody writes this", "row_count")] * 2,
    result("2023-03-12 02:30:00", "FAIL", -1, "ring.1"),
]

SUITE_RULES = [
    make_rule(9001, "between", "avg_speed_mph"),
    make_rule(9002, "in_set", "payment_type", mostly=0.0),
    make_rule(9003, "in_set", "vendor_id", allowed=[None, 1.0], severity="WARN"),
    make_rule(9004, "not_null", "pickup_borough"),
    make_rule(9005, "not_null", "Fare_Amount"),
]

CSV_LINES = [
    '9001,"a ""b"", c",,""',
    '9002,"open,x,y',
    '9003,a"b,c,d',
    '"9004", a ,"b\\",#',
    "1.0,a,b,c",
    " ",
    "9001,,,",
]

EDGE_CASE_ROWS = {
    "raw_trips": RAW_TRIPS,
    "reissued_trips": REISSUED_TRIPS,
    "trip_messages": TRIP_MESSAGES,
    "taxi_zones": [
        {"locationid": 9001, "borough": None, "zonename": "", "service_zone": None}
    ],
    "zone_csv": [
        {"line_no": 9000 + index, "csv_line": line}
        for index, line in enumerate(CSV_LINES)
    ],
    "suite_rules": SUITE_RULES,
    "run_events": RUN_EVENTS,
    "column_edges": COLUMN_EDGES,
    "test_log": TEST_LOG,
}
