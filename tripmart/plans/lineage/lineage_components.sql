WITH RECURSIVE edges AS {{dataset_edges}}, neighbours AS (
    SELECT src, dst FROM edges UNION SELECT dst, src FROM edges
), labels(dataset, label) AS (
    SELECT src, src FROM neighbours
    UNION
    SELECT dst, label FROM labels JOIN neighbours ON src = dataset AND label < dst
)
SELECT
    *,
    count(*) OVER (PARTITION BY component) AS component_size,
    bool_or(dataset = 'core.fct_trips') OVER (PARTITION BY component) AS joins_core
FROM (SELECT dataset, min(label) AS component FROM labels GROUP BY ALL)
