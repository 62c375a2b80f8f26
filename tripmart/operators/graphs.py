"""Graph algorithms implemented as iterative joins over distinct edges with ``src`` and ``dst`` columns.

They run to convergence, so there is no depth limit and cycles are supported. Each iteration is checkpointed to the
shared scratch directory for recovery from executor loss. Edges of high-degree nodes are salted in every join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.conditions import null_to_false
from tripmart.operators.joins import (
    Skewed,
    broadcast_if_small,
    join_many_to_many,
    join_skewed,
)
from tripmart.operators.relational import explode_records, union_all
from tripmart.sources.scratch import (
    iterate_until_converged,
    materialize,
    materialize_and_check_any,
    materialize_if_nonempty,
    materialized,
)

PropagationStep = Callable[[DataFrame], DataFrame]
EdgeLabeller = Callable[[DataFrame, DataFrame], DataFrame]

HOPS_PER_PASS = 4


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that appears as a source or destination."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def find_root_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with outgoing edges but no incoming edges."""
    return _get_node_degree_flags(edges).filter(~F.col("entered")).select("node")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and destination of each edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def make_propagation_step(
    edges: DataFrame, extra_keys: Sequence[str] = ()
) -> PropagationStep:
    """Build a step that sends each row from its ``node`` along every outgoing edge matching on ``extra_keys``."""
    # Filtering nulls up front gives all hops the same plan, so Spark computes each only once.
    non_null_edges = edges.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in edges.columns)
    )
    out_edges = Skewed(
        broadcast_if_small(non_null_edges.withColumnRenamed("src", "node")),
        ["node", *extra_keys],
        many_partners=True,
    )
    return lambda df: out_edges.join(df).drop("node").withColumnRenamed("dst", "node")


def propagate_min(seeds: DataFrame, step: PropagationStep, value_col: str) -> DataFrame:
    """Propagate from the seeds and return the minimum ``value_col`` per key. All other columns form the key.

    ``step`` sends messages to neighbours and must be monotonic: a smaller input never gives a larger output.
    Only newly improved rows propagate further, and messages are aggregated after every hop,
    so the cost scales with the result size rather than the number of paths.
    Each iteration stores only its new or improved rows, and these deltas are merged once at the end.
    """
    keys = [name for name in seeds.columns if name != value_col]
    min_value = F.min(value_col).alias(value_col)
    min_only_in_last_hop = (
        ~null_to_false(
            F.min(F.when(~F.col("last"), F.col(value_col))) == F.min(value_col)
        )
    ).alias("unexplored")

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        explored, messages = [], step(frontier)
        for _ in range(HOPS_PER_PASS - 1):
            explored.append(messages.groupBy(*keys).agg(min_value))
            messages = step(explored[-1])
        tagged_messages = union_all(*explored).withColumn(
            "last", F.lit(False)
        ), messages.withColumn("last", F.lit(True))
        return (
            union_all(*tagged_messages)
            .groupBy(*keys)
            .agg(min_value, min_only_in_last_hop)
        )

    def filter_improved(messages: DataFrame, visited: DataFrame) -> DataFrame:
        # Filter earlier iterations to the message keys to avoid shuffling their other rows.
        previous_values = visited.join(
            broadcast_if_small(messages.select(*keys)), keys, "left_semi"
        )
        joined_df = messages.join(
            previous_values.groupBy(*keys).agg(F.min(value_col).alias("_best")),
            keys,
            "left",
        )
        return joined_df.filter(
            ~null_to_false(F.col("_best") <= F.col(value_col))
        ).select(*messages.columns)

    deltas, has_unexplored = [frontier := materialize(seeds)], True
    while has_unexplored:
        with materialized(expand_frontier(frontier)) as messages:
            updates, has_unexplored = materialize_and_check_any(
                filter_improved(messages, union_all(*deltas)), F.col("unexplored")
            )
        deltas.append(updates.drop("unexplored"))
        frontier = updates.filter("unexplored").drop("unexplored")
    return union_all(*deltas).groupBy(*keys).agg(min_value)


def shortest_path_lengths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the shortest path length (``hops``) from each ``start`` node to every other reachable ``node``."""
    seeds = start_nodes.select(
        "node", F.col("node").alias("start"), F.lit(0).alias("hops")
    )
    step = make_propagation_step(edges)
    distances = propagate_min(
        seeds, lambda df: step(df).withColumn("hops", F.col("hops") + 1), "hops"
    )
    return distances.filter(F.col("hops") > 0)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Compute the shortest path length (``hops``) from each ``src`` to every other reachable ``dst``.

    Uses path doubling: joining paths of exactly k hops to paths of at most k hops extends
    coverage to 2k hops, so each iteration doubles the depth.
    """
    hops = F.col("hops")

    def extend_paths(paths: DataFrame, iteration: int) -> DataFrame:
        depth = 2**iteration
        prefixes = paths.filter(hops == depth).select("src", F.col("dst").alias("via"))
        suffixes = paths.select(
            F.col("src").alias("via"), "dst", (hops + depth).alias("hops")
        )
        extended_paths = (
            join_many_to_many(suffixes, prefixes, "via")
            .drop("via")
            .filter(F.col("src") != F.col("dst"))
        )
        shortest_paths = (
            union_all(paths.drop("extensible"), extended_paths)
            .groupBy("src", "dst")
            .agg(F.min(hops).alias("hops"))
        )
        return shortest_paths.withColumn("extensible", hops == 2 * depth)

    return iterate_until_converged(
        edges.select("src", "dst", F.lit(1).alias("hops")),
        extend_paths,
        while_any="extensible",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``, ignoring edge direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). They never increase the edge count, and flatten a path in logarithmically many iterations.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")

    def apply_star_steps(pairs: DataFrame, _: int) -> DataFrame:
        skewed_by_high = Skewed(pairs, ["high"])
        # Large star: connect each node's larger neighbours to its minimum neighbour.
        parents = pairs.groupBy(high).agg(F.min(low)).toDF("low", "least")
        pairs = join_skewed(pairs, parents, "low", "left").select(
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
            low.alias("former"),
        )
        # Small star: connect each node and its other smaller neighbours to its minimum neighbour.
        parents = pairs.groupBy(high).agg(F.min(low).alias("least"))
        pairs = (
            skewed_by_high.with_rows(pairs)
            .join(parents)
            .select(
                F.when(low == min_neighbour, high).otherwise(low).alias("high"),
                min_neighbour.alias("low"),
                (F.col("moved") | (low != min_neighbour)).alias("moved"),
            )
        )
        return pairs.groupBy(high, low).agg(F.max("moved").alias("moved"))

    canonical_edges = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    stars = iterate_until_converged(
        canonical_edges, apply_star_steps, while_any="moved"
    )
    return stars.select(
        F.explode(F.array(high, low)).alias("node"), low.alias("component")
    ).distinct()


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its strongly connected ``component``.

    Each node is labelled with its lowest-ranked upstream and downstream nodes. If the two match,
    it shares a component with that node. An edge whose endpoints have different labels is not on a cycle;
    the remaining edges are trimmed and partitioned again. Ranking by hash keeps the iteration count low.
    """
    assignments = [get_nodes(edges).withColumn("component", F.col("node"))]
    label_endpoints = make_edge_labeller(edges)
    while (edges := _trim_acyclic_edges(edges, label_endpoints)) is not None:
        labels = materialize(_propagate_min_bidirectional(edges))
        resolved_nodes = labels.filter(F.col("upstream") == F.col("downstream"))
        component_ids = resolved_nodes.groupBy("upstream").agg(
            F.min("node").alias("component")
        )
        assignments.append(
            join_skewed(resolved_nodes, component_ids, "upstream").select(
                "node", "component"
            )
        )

        unresolved_nodes = labels.filter(
            F.col("upstream") != F.col("downstream")
        ).select("node", F.struct("upstream", "downstream"))
        same_label_edges = label_endpoints(edges, unresolved_nodes).filter(
            F.col("src_label") == F.col("dst_label")
        )
        edges = materialize_if_nonempty(same_label_edges.select("src", "dst"))
    return (
        union_all(*assignments)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Compute the length (``hops``) of the longest path ending at each ``node``. The graph must be acyclic."""
    seeds = find_root_nodes(edges).withColumn("negated", F.lit(0))
    step = make_propagation_step(edges)
    negated_depths = propagate_min(
        seeds,
        lambda df: step(df).withColumn("negated", F.col("negated") - 1),
        "negated",
    )
    return negated_depths.select("node", (-F.col("negated")).alias("hops"))


def make_edge_labeller(all_edges: DataFrame) -> EdgeLabeller:
    """Build a function that adds ``src_label`` and ``dst_label`` to any subset of the edges, counting hot keys once.

    The function takes the edges and a (node, label) DataFrame, and drops edges with an unlabelled endpoint.
    """
    skewed_by_endpoint = {
        endpoint: Skewed(all_edges, [endpoint]) for endpoint in ("src", "dst")
    }

    def label_endpoints(edges: DataFrame, labels: DataFrame) -> DataFrame:
        for endpoint, skewed in skewed_by_endpoint.items():
            edges = skewed.with_rows(edges).join(
                labels.toDF(endpoint, f"{endpoint}_label")
            )
        return edges

    return label_endpoints


def _get_node_degree_flags(edges: DataFrame) -> DataFrame:
    """Flag whether each ``node`` has incoming (``entered``) and outgoing (``left``) edges."""
    endpoints = [
        {"node": F.col("src"), "entered": False},
        {"node": F.col("dst"), "entered": True},
    ]
    flag_exprs = F.bool_or("entered").alias("entered"), F.bool_or(
        ~F.col("entered")
    ).alias("left")
    return edges.select(explode_records(endpoints)).groupBy("node").agg(*flag_exprs)


def _trim_acyclic_edges(
    edges: DataFrame | None, label_endpoints: EdgeLabeller, iterations: int = 2
) -> DataFrame | None:
    """Remove the edges of source and sink nodes, which cannot be on a cycle. None represents an empty edge set."""
    if edges is None or iterations == 0:
        return edges
    internal_nodes = (
        _get_node_degree_flags(edges)
        .filter(F.col("entered") & F.col("left"))
        .select("node", "entered")
    )
    return _trim_acyclic_edges(
        materialize_if_nonempty(
            label_endpoints(edges, internal_nodes).select("src", "dst")
        ),
        label_endpoints,
        iterations - 1,
    )


def _propagate_min_bidirectional(edges: DataFrame) -> DataFrame:
    is_forward = F.col("forward")
    bidirectional_edges = union_all(
        edges.withColumn("forward", F.lit(True)),
        reverse_edges(edges).withColumn("forward", F.lit(False)),
    )
    seeds = get_nodes(edges).select(
        "node",
        F.explode(F.lit([True, False])).alias("forward"),
        F.struct(F.xxhash64("node").alias("rank"), "node").alias("lowest"),
    )
    min_labels = propagate_min(
        seeds, make_propagation_step(bidirectional_edges, ["forward"]), "lowest"
    )
    return min_labels.groupBy("node").agg(
        F.min(F.when(is_forward, F.col("lowest"))).alias("upstream"),
        F.min(F.when(~is_forward, F.col("lowest"))).alias("downstream"),
    )
