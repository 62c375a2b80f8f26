"""Full reloads of the star schema's two sources: the trips lake table and the zone lookup."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.layouts import LAKE_COLUMN_MAPPING, conform_to_schema
from tripmart.operators.models import stage_zones
from tripmart.operators.zones import parse_zone_lines
from tripmart.plans.lake.deliveries import (
    Deliveries,
    as_raw_trip_source,
    get_source_files,
)
from tripmart.plans.lineage.column_links import ColumnEdge, record_column_edges
from tripmart.schemas import LAKE_TRIPS, TAXI_ZONES
from tripmart.sources.catalog import create_temp_view
from tripmart.sources.inputs import read_lookup_lines, read_with_schema
from tripmart.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

LAKE = Table("lake_trips", in_catalog=True)
LAKE_FILES = Table("lake_files")
ZONE_LOOKUP = Table("taxi_zones")
REJECTED_ZONE_LINES = Table("rejected_zone_lines")


def reload_lake(
    warehouse: Warehouse, source: str | Deliveries, recreate: bool = False
) -> DataFrame:
    """Overwrite the lake table with the raw files at ``source``, register it, and read it back from the catalog.

    The table has no source file column, so files are tracked in a separate manifest that builds propagate to the fact table.
    An existing table with a different schema is replaced only if ``recreate`` is set.
    """
    txn = warehouse.draft()
    if warehouse.has(LAKE) and warehouse.schema(LAKE) != LAKE_TRIPS and not recreate:
        raise ValueError(
            f"{LAKE.name} exists with other columns; reload it with the recreate option"
        )
    raw_df = as_raw_trip_source(source).read(warehouse.spark)
    txn.replace(LAKE, conform_to_schema(raw_df))
    txn.replace(LAKE_FILES, get_source_files(raw_df))
    source_columns = {name: name for name in LAKE_TRIPS} | {
        name: raw_name for raw_name, name in LAKE_COLUMN_MAPPING.items()
    }
    record_column_edges(
        txn,
        [
            ColumnEdge("ingest", "raw_trips", source_columns[name], LAKE.name, name)
            for name in LAKE_TRIPS
        ],
    )
    return warehouse.spark.table(txn.publish().catalog_name(LAKE.name))


def seed_lookup(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the zone lookup from a ``.csv`` file or a Parquet table, and return the staged zones."""
    if path.lower().endswith(".csv"):
        return load_zone_lookup(warehouse, read_lookup_lines(warehouse.spark, path))
    return stage_zones(
        warehouse.replace(
            ZONE_LOOKUP, read_with_schema(warehouse.spark, path, TAXI_ZONES)
        )
    )


def load_zone_lookup(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the zone lookup from numbered CSV lines, and return its staging view.

    Invalid lines are quarantined in a separate table with their rejection reason.
    """
    parsed_df = parse_zone_lines(lines)
    is_valid = F.col("problem").isNull()
    txn = warehouse.draft()
    txn.replace(ZONE_LOOKUP, parsed_df.filter(is_valid).select("line_no", *TAXI_ZONES))
    txn.replace(
        REJECTED_ZONE_LINES,
        parsed_df.filter(~is_valid).select("line_no", "csv_line", "problem"),
    )
    warehouse = txn.publish()
    if rejected_count := warehouse.read(REJECTED_ZONE_LINES).count():
        logger.warning(
            "%d lines of the lookup are no zones; see table %s",
            rejected_count,
            REJECTED_ZONE_LINES.name,
        )
    return create_temp_view(
        stage_zones(warehouse.read(ZONE_LOOKUP), keep=["line_no"]), "stg_taxi_zones"
    )
