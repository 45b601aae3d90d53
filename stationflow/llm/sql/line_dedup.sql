WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INTEGER AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT
        doc_id, number, content, lead(number) OVER page AS next_number, lead(content) OVER page AS next_content,
        count(*) OVER (PARTITION BY doc_id) AS n_filled
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW page AS (PARTITION BY doc_id ORDER BY number)
),
runs AS (
    SELECT doc_id, number AS opens, next_number AS closes, [content, next_content] AS run
    FROM filled
    WHERE next_number IS NOT NULL
    UNION ALL
    SELECT doc_id, number, number, [content]
    FROM filled
    WHERE length(content) >= 50 OR n_filled = 1
),
repeated AS (
    SELECT DISTINCT doc_id, unnest(generate_series(opens, closes)) AS number, true AS goes
    FROM (FROM runs QUALIFY [doc_id, opens] > min([doc_id, closes]) OVER (PARTITION BY run))
),
rebuilt AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text,
        list(number ORDER BY number) FILTER (goes) AS removed
    FROM lines
    LEFT JOIN repeated USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(len(removed), 0) AS n_removed, coalesce(removed, []) AS removed_lines
FROM documents
LEFT JOIN rebuilt USING (doc_id)
