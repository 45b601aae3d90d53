-- Every element of every sound body, with the record that it yields, or null.
-- uses: responses
WITH bodies AS (
    SELECT
        * EXCLUDE (body, doc),
        CASE WHEN json_exists(doc, '$.features') THEN json_extract(doc, '$.features[*]') ELSE [doc::JSON] END AS items,
        coalesce(len(json_keys(items[1], '$.properties')) > 0, false) AS unwrapped
    FROM responses
    WHERE doc IS NOT NULL
),
listed AS (
    SELECT * EXCLUDE (items), unnest(items) AS element, (generate_subscripts(items, 1) - 1)::INTEGER AS pos FROM bodies
),
chosen AS (
    SELECT *, CASE WHEN unwrapped THEN element -> 'properties' ELSE element END AS candidate FROM listed
)
SELECT * EXCLUDE (candidate), CASE WHEN json_type(candidate) = 'OBJECT' THEN candidate END AS record FROM chosen
