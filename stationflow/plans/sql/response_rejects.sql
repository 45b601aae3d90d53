-- uses: elements
SELECT endpoint, response_id, pos, 'record' AS cause, url, status, reason FROM elements WHERE record IS NULL
UNION ALL
SELECT endpoint, response_id, -1, CASE WHEN status = 200 THEN 'body' ELSE 'status' END, url, status, reason
FROM responses
WHERE doc IS NULL
