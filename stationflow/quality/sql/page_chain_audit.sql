-- uses: responses
WITH RECURSIVE sound_pages AS (
    SELECT
        endpoint, run_ts, url, doc ->> '$.pagination.next' AS link,
        coalesce(json_array_length(doc, '$.features'), 0)::BIGINT AS features
    FROM responses
    WHERE endpoint IN ('station', 'observation') AND doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint, run_ts, url ORDER BY response_id) = 1
),
walks AS (
    SELECT p.endpoint, p.run_ts, [p.url] AS visited, p.link, p.features
    FROM sound_pages p
    ANTI JOIN sound_pages q ON q.endpoint = p.endpoint AND q.run_ts = p.run_ts AND q.link = p.url
    UNION ALL
    SELECT w.endpoint, w.run_ts, list_append(w.visited, p.url), p.link, w.features + p.features
    FROM walks w
    JOIN sound_pages p ON p.endpoint = w.endpoint AND p.run_ts = w.run_ts AND p.url = w.link
    WHERE NOT list_contains(w.visited, p.url)
)
SELECT
    endpoint, run_ts, visited[1] AS first_url, visited[-1] AS last_url, len(visited) AS pages, features,
    CASE WHEN link IS NULL THEN 'complete' WHEN list_contains(visited, link) THEN 'loop' ELSE 'broken' END AS ending
FROM walks
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY endpoint, run_ts, visited[1])
