WITH RECURSIVE edges AS {{dataset_edges}}, chains(dataset, upstream, hops) USING KEY (dataset, upstream) AS (
    SELECT dst, src, 1 FROM edges
    UNION ALL
    SELECT DISTINCT edges.dst, chains.upstream, chains.hops + 1
    FROM chains
    JOIN edges ON edges.src = chains.dataset
    ANTI JOIN recurring.chains AS known ON known.dataset = edges.dst AND known.upstream = chains.upstream
)
SELECT *, upstream NOT IN (SELECT dst FROM edges) AS is_source FROM chains WHERE dataset <> upstream
