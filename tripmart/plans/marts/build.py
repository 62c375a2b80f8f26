"""Define the seven models of the star schema and build them in dependency order."""

from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import exact_sum
from tripmart.operators import models, rollups
from tripmart.operators.layouts import rename_to_lake_columns
from tripmart.operators.models import TRIP_ENDPOINTS
from tripmart.operators.relational import union_all
from tripmart.operators.zones import require_unique_ids
from tripmart.plans.lake.deliveries import get_source_files
from tripmart.plans.lineage.column_links import ColumnEdge, record_column_edges
from tripmart.sources.catalog import create_table_alias_view, create_temp_view
from tripmart.sources.merging import MergeOnReadTable
from tripmart.sources.run_log import RunLog
from tripmart.sources.warehouse import Transaction, Table, Warehouse

FACT = Table(
    "fct_trips",
    partition_by="pickup_month",
    sort_by=("pickup_date", "pickup_zone_id"),
    in_catalog=True,
)
DIM_ZONES = Table("dim_zones", sort_by=("zone_id",), in_catalog=True)
DIM_DATES = Table("dim_dates", sort_by=("date_day",), in_catalog=True)
DAILY_REVENUE = Table("agg_daily_revenue", sort_by=("pickup_date",), in_catalog=True)
REVENUE_ROLLUP = MergeOnReadTable(
    Table("mv_daily_revenue"), lambda df: rollups.merge_rollup(df, ["pickup_date"])
)
MART_DATE_COLUMNS = {
    FACT: "pickup_date",
    DAILY_REVENUE: "pickup_date",
    DIM_DATES: "date_day",
    DIM_ZONES: None,
}

# Manifest of the source files loaded into the fact table, and the metadata key for whether that list is known.
FACT_FILES = Table("fact_files")
FACT_FILES_KNOWN = "fact_files_known"


@dataclass(frozen=True)
class Model:
    """A named transformation of other models or sources. A model without a ``table`` is a view.

    ``computed`` maps each derived or renamed column to its input columns; the ``"*"`` key matches all columns.
    """

    name: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    table: Table | None = None
    computed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def job_name(self) -> str:
        """The name of the model's build job in the lineage log."""
        return f"build_{self.name}"

    def define(self, datasets: Mapping[str, DataFrame]) -> DataFrame:
        """Apply the transformation to the model's inputs and return the lazy DataFrame."""
        return self.transform(*(datasets[name] for name in self.inputs))

    def build(
        self,
        txn: Transaction,
        datasets: Mapping[str, DataFrame],
        files: DataFrame | None,
    ) -> DataFrame:
        """Write the model in the transaction if it is a table, and return the DataFrame for downstream models."""
        if self.table == FACT:
            return replace_fact(txn, self.define(datasets), files)
        if self.table == DIM_DATES and DAILY_REVENUE.name in datasets:
            # The daily mart has the same dates as the fact table and is much smaller.
            return txn.replace(DIM_DATES, self.transform(datasets[DAILY_REVENUE.name]))
        return (
            txn.replace(self.table, self.define(datasets))
            if self.table
            else self.define(datasets)
        )

    def column_links(self, datasets: Mapping[str, DataFrame]) -> list[ColumnEdge]:
        """Return the lineage edges from the columns of the model's direct inputs to its output columns."""
        dataset_by_column = {
            column: name
            for name in self.inputs
            for column in rename_to_lake_columns(datasets[name]).columns
        }
        return [
            ColumnEdge(
                self.job_name,
                dataset_by_column[src_column],
                src_column,
                self.name,
                dst_column,
            )
            for dst_column in datasets[self.name].columns
            for src_column in self.computed.get(dst_column)
            or self.computed.get("*")
            or (dst_column,)
        ]

    def open(
        self, warehouse: Warehouse, datasets: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Read the model's published table, or return its lazy definition if it is a view."""
        return warehouse.read(self.table) if self.table else self.define(datasets)

    def serve(
        self, warehouse: Warehouse, datasets: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Register the published model as a session view under its unqualified name, and return that view."""
        if not self.table:
            return create_temp_view(self.define(datasets), self.name)
        return create_table_alias_view(
            warehouse.spark, warehouse.catalog_name(self.name), self.name
        )


_TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
_STAGED_TRIPS_LINEAGE = {
    "pickup_zone_id": ("pu_location_id",),
    "dropoff_zone_id": ("do_location_id",),
}
_STAGED_ZONES_LINEAGE = {"zone_id": ("locationid",), "zone_name": ("zonename",)}
_ENRICHED_LINEAGE = {
    "trip_duration_min": _TIMESTAMP_COLUMNS,
    "avg_speed_mph": ("trip_distance", *_TIMESTAMP_COLUMNS),
    "tip_pct": ("tip_amount", "fare_amount"),
    **{
        f"{endpoint}_{label}": (f"{endpoint}_zone_id", "zone_id", label)
        for endpoint in TRIP_ENDPOINTS
        for label in ("zone_name", "borough")
    },
}
_DATE_LINEAGE = dict.fromkeys(["pickup_date", "pickup_month"], ("pickup_datetime",))
_DAILY_REVENUE_LINEAGE = {
    "trip_count": ("pickup_date",),
    "total_fare": ("fare_amount",),
    "total_tips": ("tip_amount",),
    "total_revenue": ("total_amount",),
    **{
        f"avg_{name}": (name,)
        for name in ("trip_distance", "trip_duration_min", "tip_pct")
    },
}

MODELS = (
    Model(
        "stg_taxi_trips",
        ("lake_trips",),
        models.stage_trips,
        computed=_STAGED_TRIPS_LINEAGE,
    ),
    Model(
        "stg_taxi_zones",
        ("taxi_zones",),
        models.stage_zones,
        computed=_STAGED_ZONES_LINEAGE,
    ),
    Model(
        "int_trips_enriched",
        ("stg_taxi_trips", "stg_taxi_zones"),
        models.enrich_trips,
        computed=_ENRICHED_LINEAGE,
    ),
    Model(DIM_ZONES.name, ("stg_taxi_zones",), models.zone_dimension, DIM_ZONES),
    Model(FACT.name, ("int_trips_enriched",), models.trip_fact, FACT, _DATE_LINEAGE),
    Model(
        DAILY_REVENUE.name,
        (FACT.name,),
        models.daily_revenue,
        DAILY_REVENUE,
        _DAILY_REVENUE_LINEAGE,
    ),
    Model(
        DIM_DATES.name,
        (FACT.name,),
        models.date_dimension,
        DIM_DATES,
        {"*": ("pickup_date",)},
    ),
)
MODEL_NAMES = tuple(model.name for model in MODELS)
TRIP_MODELS = ("stg_taxi_trips", "int_trips_enriched", FACT.name)
VIEW_NAMES = tuple(model.name for model in MODELS if not model.table)


def define_models(
    lake: DataFrame, zone_lookup: DataFrame, warehouse: Warehouse | None = None
) -> dict[str, DataFrame]:
    """Return all models by name. Tables are read from ``warehouse`` if given, and otherwise computed lazily."""
    datasets = {"lake_trips": lake, "taxi_zones": zone_lookup}
    for model in MODELS:
        datasets[model.name] = (
            model.open(warehouse, datasets) if warehouse else model.define(datasets)
        )
    return {name: datasets[name] for name in MODEL_NAMES}


def build_models(
    warehouse: Warehouse,
    lake: DataFrame,
    zone_lookup: DataFrame,
    select: Collection[str] = MODEL_NAMES,
    log: RunLog | None = None,
    files: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Run a full refresh of the selected models, publish them atomically, and return their session views by name.

    Unselected tables are used as is, and must exist if a selected model reads them.
    If ``log`` is given, each model is logged as a run that completes once all models are published.
    ``files`` lists the source files when the ``lake`` rows do not identify them, so incremental loads can skip them.
    """
    if unknown_names := set(select) - set(MODEL_NAMES):
        raise ValueError(f"no such models: {sorted(unknown_names)}")
    selected = [model for model in MODELS if model.name in select]
    required_inputs = {name for model in selected for name in model.inputs}
    if FACT.name in select:
        require_unique_ids(models.stage_zones(zone_lookup))
    txn = warehouse.draft()
    files = get_source_files(lake) if files is None else files
    datasets = {"lake_trips": lake, "taxi_zones": zone_lookup}
    with ExitStack() as run_stack:
        for model in MODELS:
            if model.name in select:
                if log:
                    run_stack.enter_context(
                        log.run(model.job_name, model.inputs, model.name)
                    )
                datasets[model.name] = model.build(txn, datasets, files)
            elif model.name in required_inputs or not model.table:
                datasets[model.name] = model.open(warehouse, datasets)
        record_column_edges(
            txn, [edge for model in selected for edge in model.column_links(datasets)]
        )
        txn.publish()
    return {model.name: model.serve(warehouse, datasets) for model in selected}


def write_fact(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Overwrite the fact table and return it, including its ``pickup_month`` partition column."""
    txn = warehouse.draft()
    replace_fact(txn, fact, files=None)
    return txn.publish().read(FACT)


def replace_fact(
    txn: Transaction, fact: DataFrame, files: DataFrame | None
) -> DataFrame:
    """Stage a full overwrite of the fact table, its source file manifest (if known) and the rollup (if attached)."""
    staged_fact = txn.replace(FACT, models.with_pickup_month(fact))
    txn.notes[FACT_FILES_KNOWN] = files is not None
    if files is not None:
        txn.replace(FACT_FILES, files)
    if is_rollup_attached(txn.warehouse):
        txn.replace(REVENUE_ROLLUP.table, rollups.compute_revenue_partials(staged_fact))
    return staged_fact


def replace_daily_mart(txn: Transaction, daily_revenue: DataFrame) -> DataFrame:
    """Stage an overwrite of the daily mart, and rebuild the date dimension, if present, to match its date range."""
    staged_mart = txn.replace(DAILY_REVENUE, daily_revenue)
    if txn.warehouse.has(DIM_DATES):
        txn.replace(DIM_DATES, models.date_dimension(staged_mart))
    return staged_mart


def attach_rollup(warehouse: Warehouse) -> None:
    """Backfill the revenue rollup from the fact table. Every job that modifies the fact table then keeps it in sync."""
    txn = warehouse.draft()
    REVENUE_ROLLUP.claim(txn, FACT.name)
    txn.replace(
        REVENUE_ROLLUP.table, rollups.compute_revenue_partials(warehouse.read(FACT))
    )
    txn.publish()


def is_rollup_attached(warehouse: Warehouse) -> bool:
    """Return True if the rollup's source is the fact table, and False if it is a stream or is not set."""
    return REVENUE_ROLLUP.fed_by(warehouse) == FACT.name


def sum_revenue(df: DataFrame) -> Column:
    """Return an expression that sums a model's revenue as ``revenue``, which is null if it has no revenue column."""
    revenue_columns = [
        name for name in ("total_amount", "total_revenue") if name in df.columns
    ]
    return exact_sum(
        revenue_columns[0] if revenue_columns else F.lit(None).cast("double")
    ).alias("revenue")


def summarize_catalog_marts(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, date range and revenue of each mart, read by name from the catalog."""

    def summarize_mart(table: Table) -> DataFrame:
        df = spark.table(f"{database}.{table.name}")
        date_column = (
            F.col(MART_DATE_COLUMNS[table])
            if MART_DATE_COLUMNS[table]
            else F.lit(None).cast("date")
        )
        date_bounds = F.min(date_column).alias("first_date"), F.max(date_column).alias(
            "last_date"
        )
        return df.agg(
            F.lit(table.name).alias("mart"),
            F.count("*").alias("row_count"),
            *date_bounds,
            sum_revenue(df),
        )

    return union_all(*map(summarize_mart, MART_DATE_COLUMNS))


def compute_control_totals(built_models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and revenue of each built model. Revenue must match across all models that have it."""

    def summarize_model(model: Model, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(model.name).alias("model_name"),
            F.lit("table" if model.table else "view").alias("materialized"),
            F.count("*").alias("row_count"),
            sum_revenue(df),
        )

    return union_all(
        *(
            summarize_model(model, built_models[model.name])
            for model in MODELS
            if model.name in built_models
        )
    )
