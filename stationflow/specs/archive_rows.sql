-- Every row of every archived file, with the file's header and the row's kind.
WITH files AS (
    SELECT file_path, [
        [
            CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)
        ]
        FOR line IN regexp_extract_all(file_text, '(?:"[^"]*"|[^"\r\n])+')
    ] AS lines
    FROM observation_files
),
numbered AS (
    SELECT file_path, lines[1] AS header, unnest(lines) AS row_cells, generate_subscripts(lines, 1) AS place FROM files
)
SELECT *, CASE
    WHEN place = 1 THEN 'header'
    WHEN row_cells[1] = header[1] THEN 'repeated'
    WHEN len(row_cells) <> len(header) THEN 'ragged'
    ELSE 'good'
END AS kind
FROM numbered
