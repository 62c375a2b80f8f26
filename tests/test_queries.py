"""Compare each registered query with its reference SQL, using sample tables with edge-case rows added."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, rows, connect_duckdb
from tests.odd_rows import EDGE_CASE_ROWS
from tripmart.definitions import get_query_sql, expand_sql
from tripmart.plans.learning import training
from tripmart.registry import QUERIES
from tripmart.sources.inputs import get_input_path, read_input

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    for name, edge_case_rows in EDGE_CASE_ROWS.items():
        sample_table = pq.read_table(get_input_path(f"{data_root}/sf0.01", name))
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(edge_case_rows, sample_table.schema)]
        )
        pq.write_table(combined_table, get_input_path(tables_dir, name))
    return tables_dir


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Run the selected comparisons concurrently in separate Spark sessions, since each leaves most cores idle."""

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir),
            get_query_sql(QUERIES[name]),
            data_dir,
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_nondeterministic_and_metadata_queries_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "approx_distinct_profile",
        "approx_fare_quantiles",
        "audited_write",
        "model_column_lineage",
        "preview_trips",
        "sample_failing_rows",
        "score_trip_anomalies",
    }


def test_reference_sql_results_are_not_empty(data_dir):
    conn = connect_duckdb(data_dir)
    assert [
        name
        for name in QUERIES_WITH_SQL
        if not conn.sql(get_query_sql(QUERIES[name])).fetchall()
    ] == []


def test_preview_returns_subset_of_fact_rows(spark, data_dir):
    preview_rows = rows(QUERIES["preview_trips"](spark, data_dir))
    fact_rows = (
        connect_duckdb(data_dir).sql(expand_sql("FROM {{fct_trips}}")).fetchall()
    )
    assert len(preview_rows) == 10
    assert all(preview_rows.count(row) <= fact_rows.count(row) for row in preview_rows)


def test_approx_fare_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    fares_sql = "SELECT pickup_zone_id, list(fare_amount) FROM {{valid_trips}} WHERE fare_amount NOTNULL GROUP BY ALL"
    fares_by_zone = dict(connect_duckdb(data_dir).sql(expand_sql(fares_sql)).fetchall())
    estimates = QUERIES["approx_fare_quantiles"](spark, data_dir).collect()
    assert len(estimates) == 6 * len(fares_by_zone)
    for zone, pct, count, estimate in estimates:
        assert count == len(fares_by_zone[zone]) and estimate in fares_by_zone[zone]
        assert (
            sum(fare <= estimate for fare in fares_by_zone[zone]) * 100
            >= (pct - 1) * count
        )
        assert (
            sum(fare < estimate for fare in fares_by_zone[zone]) * 100
            <= (pct + 1) * count
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    raw_pdf = pq.read_table(get_input_path(data_dir, "raw_trips")).to_pandas()
    profile = QUERIES["approx_distinct_profile"](spark, data_dir).collect()
    assert len(profile) == 5 * raw_pdf.load_date.nunique()
    for load_date, column, count, distinct_in_load, cumulative_distinct in profile:
        values = raw_pdf[column][raw_pdf.load_date == load_date]
        assert count == values.count()
        assert distinct_in_load == pytest.approx(values.nunique(), rel=0.05, abs=2)
        assert cumulative_distinct == pytest.approx(
            raw_pdf[column][raw_pdf.load_date <= load_date].nunique(), rel=0.05, abs=2
        )


def test_audited_writes_report_output_row_counts(spark, data_dir):
    select_clause = "SELECT count(*), count(*) FILTER (is_valid), count(DISTINCT pickup_date) FILTER (is_valid)"
    ((raw_count, valid_count, day_count),) = (
        connect_duckdb(data_dir)
        .sql(expand_sql(select_clause + " FROM {{delivered_rows}}"))
        .fetchall()
    )
    events_df = QUERIES["audited_write"](spark, data_dir)
    assert rows(
        events_df.select(
            "job_name", "event_type", "input_names", "output_name", "row_count"
        )
    ) == [
        ("build_daily", "COMPLETE", "fct_trips", "agg_daily_revenue", day_count),
        ("build_daily", "START", "fct_trips", "agg_daily_revenue", None),
        ("build_fact", "COMPLETE", "lake_trips,taxi_zones", "fct_trips", valid_count),
        ("build_fact", "START", "lake_trips,taxi_zones", "fct_trips", None),
        ("ingest", "COMPLETE", "raw_trips", "lake_trips", raw_count),
        ("ingest", "START", "raw_trips", "lake_trips", None),
    ]


def test_sample_failing_rows_returns_subset_of_failures(spark, data_dir):
    select_clause = (
        "SELECT source_file, pickup_datetime, dropoff_datetime, trip_distance"
    )
    failing_rows = (
        connect_duckdb(data_dir)
        .sql(expand_sql(select_clause + " FROM {{valid_trips}} WHERE is_impossible"))
        .fetchall()
    )
    sampled_rows = (
        QUERIES["sample_failing_rows"](spark, data_dir)
        .where("check_name = 'impossible'")
        .collect()
    )
    assert sorted(row.sample_no for row in sampled_rows) == list(range(1, 21))
    assert all(
        row.failures == len(failing_rows) and row[3:] in failing_rows
        for row in sampled_rows
    )


def test_all_anomalies_are_ranked_by_score_within_each_borough(
    spark, data_dir, warehouse
):
    trips_df = training.prepare_training_data(read_input(spark, data_dir, "raw_trips"))
    training.train_anomaly_model(warehouse, trips_df)
    anomalies_df = training.write_anomalous_trips(warehouse, trips_df)
    ranked_pdf = (
        QUERIES["score_trip_anomalies"](spark, data_dir)
        .toPandas()
        .sort_values("anomaly_rank")
    )
    assert (
        ranked_pdf.trip_distance.between(0, 200).all()
        and ranked_pdf.trip_duration_min.between(1, 500).all()
    )
    assert (
        ranked_pdf.anomaly_rank.max() > 25 and len(ranked_pdf) == anomalies_df.count()
    )
    for _, borough_pdf in ranked_pdf.groupby("pickup_borough"):
        assert list(borough_pdf.anomaly_rank) == list(range(1, len(borough_pdf) + 1))
        assert borough_pdf.score.is_monotonic_decreasing


def test_lineage_maps_every_mart_column_to_source_columns(spark, data_dir):
    lineage_rows = QUERIES["model_column_lineage"](spark, data_dir).collect()
    conn = connect_duckdb(data_dir)
    mart_queries = {name: name for name in ("fct_trips", "dim_zones", "dim_dates")} | {
        "agg_daily_revenue": "daily_revenue"
    }
    mart_columns = {
        mart: conn.sql(get_query_sql(QUERIES[name])).columns
        for mart, name in mart_queries.items()
    }
    lineage = {
        (mart, column): [] for mart in mart_queries for column in mart_columns[mart]
    }
    for mart, column, source_table, source_column, *counts in sorted(lineage_rows):
        lineage[mart, column].append(source_column)
        missing_count_sql = f"count(*) FILTER ({source_column} IS NULL OR {source_column}::VARCHAR = 'nan')"
        assert conn.sql(
            f"SELECT count(*), {missing_count_sql} FROM {source_table}"
        ).fetchall() == [tuple(counts)]
    assert all(lineage.values())
    assert lineage["agg_daily_revenue", "avg_tip_pct"] == ["fare_amount", "tip_amount"]
    assert lineage["fct_trips", "dropoff_zone_name"] == [
        "dolocationid",
        "locationid",
        "zonename",
    ]
    assert (
        lineage["dim_dates", "is_weekend"]
        == lineage["agg_daily_revenue", "trip_count"]
        == ["tpep_pickup_datetime"]
    )
