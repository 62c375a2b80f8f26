WITH RECURSIVE links AS {{dataset_edges}}, reach AS {{upstream_lineage}}, peers AS (
    (SELECT dataset, upstream AS peer FROM reach INTERSECT SELECT upstream, dataset FROM reach)
    UNION SELECT src, src FROM links
    UNION SELECT dst, dst FROM links
), members AS (
    SELECT dataset, min(peer) AS group_name, count(*) AS group_size FROM peers GROUP BY ALL
), group_links AS (
    SELECT DISTINCT origin.group_name AS src, target.group_name AS dst
    FROM links
    JOIN members AS origin ON origin.dataset = links.src
    JOIN members AS target ON target.dataset = links.dst
    WHERE origin.group_name <> target.group_name
), depths(group_name, depth) AS (
    SELECT group_name, 0 FROM members
    UNION
    SELECT dst, depth + 1 FROM depths JOIN group_links ON src = group_name
)
SELECT dataset, group_name, group_size, max(depth) AS wave FROM members JOIN depths USING (group_name) GROUP BY ALL
