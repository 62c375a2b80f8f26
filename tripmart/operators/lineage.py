"""Dataset and column lineage: dependency graphs, root cause tracing and downstream impact analysis."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import seconds_between, timestamp_literal
from tripmart.operators import graphs
from tripmart.operators.joins import Skewed, join_skewed
from tripmart.operators.runs import JOB_KEY, RUN_KEY, filter_completed_events
from tripmart.sources.scratch import materialize

EDGE_KEY = (*JOB_KEY, "src_dataset", "dst_dataset")


def _extract_run_edges(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return every input-output pair of each completed run. An empty list yields a null ``src`` or ``dst``."""
    reads = filter_completed_events(events).select(
        *extra_columns,
        F.explode_outer(F.array_distinct("inputs")).alias("src"),
        F.array_distinct("outputs.dataset").alias("written"),
    )
    return reads.select(*extra_columns, "src", F.explode_outer("written").alias("dst"))


def build_dataset_edges(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct dataset edges without self-loops, materialized for the graph algorithms."""
    return materialize(
        _extract_run_edges(events, *extra_columns)
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def extract_edge_observations(events: DataFrame) -> DataFrame:
    """Return one row per edge and run, with a ``digest`` of that pair and its first and last event times."""
    run_edges = _extract_run_edges(events, *RUN_KEY, "event_time").toDF(
        *RUN_KEY, "event_time", *EDGE_KEY[-2:]
    )
    time_bounds = F.min("event_time").alias("first_seen"), F.max("event_time").alias(
        "last_seen"
    )
    digest = F.unhex(F.sha2(F.to_json(F.array(*EDGE_KEY, "run_id")), 256))
    return (
        run_edges.groupBy(*EDGE_KEY, "run_id")
        .agg(*time_bounds)
        .withColumn("digest", digest)
        .drop("run_id")
    )


def get_last_runs(observations: DataFrame) -> DataFrame:
    """Return each job's latest completion time as ``last_seen``, including runs without edges.

    Can be reapplied to its own output to merge partial results.
    """
    return observations.groupBy(*JOB_KEY).agg(F.max("last_seen").alias("last_seen"))


def build_edge_table(partials: DataFrame, last_runs: DataFrame) -> DataFrame:
    """Sum ``runs`` per job and edge. ``is_current`` flags the edges reported by the job's latest run."""
    time_bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    non_null_edges = partials.dropna(subset=["src_dataset", "dst_dataset"])
    edges = non_null_edges.groupBy(*EDGE_KEY).agg(
        F.sum("runs").alias("runs"), *time_bounds
    )
    joined = Skewed(edges, JOB_KEY).join(
        last_runs.withColumnRenamed("last_seen", "last_run")
    )
    return joined.withColumn(
        "is_current", F.col("last_seen") == F.col("last_run")
    ).drop("last_run")


def reconcile_edges(events: DataFrame, column_lineage: DataFrame) -> DataFrame:
    """Find edges that appear only in a job's runs ('undeclared') or only in its column lineage ('unobserved')."""
    observed = (
        _extract_run_edges(events, *JOB_KEY)
        .dropna()
        .toDF(*EDGE_KEY)
        .withColumn("observed", F.lit(True))
    )
    declared = column_lineage.select(*EDGE_KEY, F.lit(False).alias("observed"))
    return (
        observed.unionByName(declared)
        .groupBy(*EDGE_KEY)
        .agg(
            F.when(F.bool_and("observed"), "undeclared")
            .when(~F.bool_or("observed"), "unobserved")
            .alias("finding")
        )
        .filter(F.col("finding").isNotNull())
    )


def find_stale_datasets(events: DataFrame) -> DataFrame:
    """Find datasets whose latest build read an input that has since been updated, and report their lag."""
    run_edges = _extract_run_edges(events, "event_time")
    edges = materialize(
        run_edges.groupBy("src", "dst").agg(F.max("event_time").alias("built_at"))
    )
    latest_builds = edges.groupBy("dst").agg(F.max("built_at").alias("built_at"))
    latest_inputs = Skewed(edges, ["dst", "built_at"]).join(latest_builds, "left_semi")
    return (
        join_skewed(latest_inputs, latest_builds.toDF("src", "written_at"), "src")
        .filter(F.col("dst").isNotNull() & (F.col("written_at") > F.col("built_at")))
        .groupBy(F.col("dst").alias("dataset"), "built_at")
        .agg(
            F.count("*").alias("newer_inputs"),
            F.max(F.struct("written_at", "src"))["src"].alias("newest_input"),
            F.max(seconds_between("built_at", "written_at")).alias("behind_seconds"),
        )
    )


def get_upstream_lineage(edges: DataFrame) -> DataFrame:
    """Return each dataset's upstream datasets, with their distance in ``hops`` and a flag for raw sources."""
    sources = graphs.find_root_nodes(edges).select(
        F.col("node").alias("src"), F.lit(True).alias("is_source")
    )
    closure = join_skewed(
        graphs.transitive_closure(edges), sources, "src", "left"
    ).fillna({"is_source": False})
    return closure.select(
        F.col("dst").alias("dataset"),
        F.col("src").alias("upstream"),
        "hops",
        "is_source",
    )


def _column_node(dataset_col: str, name_col: str) -> Column:
    return F.struct(
        F.col(dataset_col).alias("dataset"), F.col(name_col).alias("column_name")
    )


def _unpack_origin(node_col: str) -> tuple[Column, Column]:
    return F.col(f"{node_col}.dataset").alias("origin_dataset"), F.col(
        f"{node_col}.column_name"
    ).alias("origin_column")


def build_column_edges(column_lineage: DataFrame) -> DataFrame:
    """Return distinct column edges without self-loops, materialized for the graph algorithms."""
    endpoints = (
        _column_node(f"{side}_dataset", f"{side}_column").alias(side)
        for side in ("src", "dst")
    )
    edges = column_lineage.dropna(subset=["src_column", "dst_column"]).select(
        *endpoints
    )
    return materialize(edges.filter(F.col("src") != F.col("dst")).distinct())


def find_column_origins(edges: DataFrame) -> DataFrame:
    """Return the root source columns of each derived column, with the shortest distance in ``hops``."""
    return graphs.shortest_path_lengths(graphs.find_root_nodes(edges), edges).select(
        "node.*", *_unpack_origin("start"), "hops"
    )


def trace_columns(tests: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each ``model_name`` and ``column_name`` to its origin columns, or to nulls if it has none.

    Only the subgraph upstream of these columns is traversed, regardless of the size of the full graph.
    """
    start_nodes = tests.select(
        _column_node("model_name", "column_name").alias("node")
    ).distinct()
    upstream = graphs.shortest_path_lengths(start_nodes, graphs.reverse_edges(edges))
    origins = join_skewed(
        upstream, graphs.find_root_nodes(edges), "node", "left_semi"
    ).select(
        F.col("start.dataset").alias("model_name"),
        "start.column_name",
        *_unpack_origin("node"),
        "hops",
    )
    traced = tests.join(origins, ["model_name", "column_name"], "left")
    return traced.select(*tests.columns, "origin_dataset", "origin_column", "hops")


def trace_to_sources(models: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each ``model_name`` to its raw sources, with one shortest path each, or to nulls if it has none."""
    step_upstream = graphs.make_propagation_step(graphs.reverse_edges(edges))

    def build_trace(hops: Column, path: Column) -> Column:
        return F.struct(hops.alias("hops"), path.alias("trace_path")).alias("trace")

    def extend_traces(frontier: DataFrame) -> DataFrame:
        extended_trace = build_trace(
            F.col("trace.hops") + 1, F.concat_ws(" > ", "node", "trace.trace_path")
        )
        return step_upstream(frontier).select("model_name", "node", extended_trace)

    model = F.col("model_name")
    seeds = models.select(model, model.alias("node"), build_trace(F.lit(0), model))
    upstream = graphs.propagate_min(seeds, extend_traces, "trace").filter(
        F.col("trace.hops") > 0
    )
    traces = join_skewed(
        upstream, graphs.find_root_nodes(edges), "node", "left_semi"
    ).select(model, F.col("node").alias("source_dataset"), "trace.*")
    return models.join(traces, "model_name", "left")


def find_blocked_datasets(failing_models: DataFrame, edges: DataFrame) -> DataFrame:
    """Find datasets that must not be served: each failing ``model_name`` and everything downstream of it.

    ``cause`` is the nearest failing model, at a distance of ``hops``. Only the nearest is tracked per dataset,
    so the cost does not grow with the number of upstream failures.
    """
    step_downstream = graphs.make_propagation_step(edges)

    def build_cause(hops: Column, cause: Column) -> Column:
        return F.struct(hops.alias("hops"), cause.alias("cause")).alias("blame")

    def propagate_cause(frontier: DataFrame) -> DataFrame:
        return step_downstream(frontier).select(
            "node", build_cause(F.col("blame.hops") + 1, F.col("blame.cause"))
        )

    seeds = failing_models.select(
        F.col("model_name").alias("node"), build_cause(F.lit(0), F.col("model_name"))
    )
    status = F.when(F.col("blame.hops") == 0, "failed").otherwise("blocked")
    return graphs.propagate_min(seeds, propagate_cause, "blame").select(
        F.col("node").alias("dataset"),
        status.alias("status"),
        "blame.cause",
        "blame.hops",
    )


def find_impacted_datasets(
    events: DataFrame, dataset: str, since: datetime
) -> DataFrame:
    """Find datasets that bad data in ``dataset`` could have reached, with the earliest time as ``tainted_at``.

    A run propagates bad data only if it completed at or after the time its input was affected.
    """
    recent_events = events.filter(F.col("event_time") >= timestamp_literal(since))
    step_downstream = graphs.make_propagation_step(
        build_dataset_edges(recent_events, "event_time")
    )

    def propagate_impact(frontier: DataFrame) -> DataFrame:
        impacted = step_downstream(frontier).filter(
            F.col("event_time") >= F.col("tainted_at")
        )
        return impacted.select("node", F.col("event_time").alias("tainted_at"))

    seed = events.sparkSession.range(1, numPartitions=1).select(
        F.lit(dataset).alias("node"), timestamp_literal(since).alias("tainted_at")
    )
    return graphs.propagate_min(seed, propagate_impact, "tainted_at").withColumnRenamed(
        "node", "dataset"
    )


def compute_rebuild_order(edges: DataFrame) -> DataFrame:
    """Assign each dataset a rebuild ``wave`` in topological order. Datasets in a cycle share a group and a wave."""
    components = materialize(graphs.strongly_connected_components(edges))
    labelled = (
        graphs.make_edge_labeller(edges)(edges, components)
        .select("src_label", "dst_label")
        .toDF("src", "dst")
    )
    cross_component_edges = labelled.filter(F.col("src") != F.col("dst"))
    waves = graphs.longest_path_lengths(
        materialize(cross_component_edges.distinct())
    ).toDF("component", "wave")
    sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    groups = sizes.join(waves, "component", "left").fillna({"wave": 0})
    return join_skewed(components, groups, "component").select(
        F.col("node").alias("dataset"),
        F.col("component").alias("group_name"),
        "group_size",
        "wave",
    )


def find_lineage_components(edges: DataFrame, core_dataset: str) -> DataFrame:
    """Return each dataset's connected component, its size, and whether it contains ``core_dataset``."""
    components = graphs.connected_components(edges).withColumnRenamed("node", "dataset")
    stats = components.groupBy("component").agg(
        F.count("*").alias("component_size"),
        F.bool_or(F.col("dataset") == core_dataset).alias("joins_core"),
    )
    return join_skewed(components, stats, "component").select(
        "dataset", "component", "component_size", "joins_core"
    )


def _extract_dataset_accesses(events: DataFrame) -> DataFrame:
    """Return each ``dataset`` read or written by a completed run. ``written_at`` is null for reads."""
    reads = filter_completed_events(events).select(
        "run_id", F.explode("inputs").alias("dataset")
    )
    writes = filter_completed_events(events).select(
        "run_id", F.explode("outputs.dataset").alias("dataset"), "event_time"
    )
    accesses = reads.unionByName(writes, allowMissingColumns=True).withColumnRenamed(
        "event_time", "written_at"
    )
    return accesses.filter(F.col("dataset").isNotNull())


def find_untested_datasets(events: DataFrame, test_results: DataFrame) -> DataFrame:
    """Find datasets that were 'never_tested' or 'written_since' their last test, and count their ``dependents``."""
    written = (
        _extract_dataset_accesses(events)
        .groupBy("dataset")
        .agg(F.max("written_at").alias("written_at"))
    )
    tested = test_results.groupBy(F.col("model_name").alias("dataset")).agg(
        F.max("run_at").alias("tested_at")
    )
    reason = F.when(F.isnull("tested_at"), "never_tested").when(
        F.expr("written_at > tested_at"), "written_since"
    )
    untested = materialize(
        written.join(tested, "dataset", "left")
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    downstream = graphs.shortest_path_lengths(
        untested.select(F.col("dataset").alias("node")), build_dataset_edges(events)
    )
    with_counts = untested.join(
        downstream.groupBy(F.col("start").alias("dataset")).count(), "dataset", "left"
    )
    return with_counts.select(
        "dataset",
        "reason",
        "written_at",
        "tested_at",
        F.zeroifnull("count").alias("dependents"),
    )


def build_dataset_catalog(
    events: DataFrame, column_lineage: DataFrame, test_results: DataFrame
) -> DataFrame:
    """Return each dataset's latest write time and its counts of reads, writes, column edges and test results."""
    accesses = (
        _extract_dataset_accesses(events)
        .groupBy("dataset", "run_id")
        .agg(
            F.bool_or(F.isnull("written_at")).alias("read"),
            F.max("written_at").alias("written_at"),
        )
    )
    column_edges = column_lineage.select(
        "dst_dataset", "src_dataset", "src_column", "dst_column"
    ).distinct()
    combined = accesses.unionByName(
        column_edges.withColumnRenamed("dst_dataset", "dataset"),
        allowMissingColumns=True,
    )
    combined = combined.unionByName(
        test_results.distinct().withColumnRenamed("model_name", "dataset"),
        allowMissingColumns=True,
    )
    return combined.groupBy("dataset").agg(
        F.count_if("read").alias("reading_runs"),
        F.count("written_at").alias("writing_runs"),
        F.max("written_at").alias("written_at"),
        F.count("src_dataset").alias("column_links"),
        F.count("status").alias("test_results"),
        F.count_if(F.col("status") == "fail").alias("failed_results"),
    )
