WITH RECURSIVE edges AS (
    SELECT DISTINCT [src_dataset, src_column] AS src, [dst_dataset, dst_column] AS dst
    FROM column_edges
    WHERE src_column IS NOT NULL AND dst_column IS NOT NULL AND src <> dst
), chains(derived, origin, hops) USING KEY (derived, origin) AS (
    SELECT dst, src, 1 FROM edges WHERE src NOT IN (SELECT dst FROM edges)
    UNION ALL
    SELECT DISTINCT edges.dst, chains.origin, chains.hops + 1
    FROM chains
    JOIN edges ON edges.src = chains.derived
    ANTI JOIN recurring.chains AS known ON known.derived = edges.dst AND known.origin = chains.origin
)
SELECT derived[1] AS dataset, derived[2] AS column_name, origin[1] AS origin_dataset, origin[2] AS origin_column, hops
FROM chains
