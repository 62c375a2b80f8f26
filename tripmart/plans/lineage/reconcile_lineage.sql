WITH observed AS (
    SELECT job_namespace, job_name, src AS src_dataset, dst AS dst_dataset FROM {{reported_links}}
), declared AS (
    SELECT job_namespace, job_name, src_dataset, dst_dataset FROM column_edges
)
SELECT *, 'undeclared' AS finding FROM (FROM observed EXCEPT FROM declared)
UNION ALL
SELECT *, 'unobserved' FROM (FROM declared EXCEPT FROM observed)
