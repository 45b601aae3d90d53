"""Delete runs of lines that occurred earlier in a corpus, found by winnowing. Only built-in functions are used.

Lines are hashed, and so is every gram of adjacent lines. The smallest gram in each window is a
fingerprint; equal runs choose the same one, so no run that fills a window is missed. Only the
positions of fingerprints that recur are joined and extended to both sides. A long line, which is often
a whole paragraph, and a text too short to fill a window are fingerprints and runs by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    greatest,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stationflow.functions.columns import bind
from stationflow.llm.tables import (
    document_key,
    settle,
    unused_column_name,
    text_of,
    join_findings,
)
from stationflow.storage import temporary_folder


def delete_repeated_runs(
    documents: DataFrame,
    min_lines: int = 2,
    gram_lines: int = 1,
    removed_column: str = "removed_lines",
    long_chars: int = 50,
) -> DataFrame:
    """Delete from ``text`` every run of ``min_lines`` or more lines that also occurs earlier.

    A line of ``long_chars`` or more characters is a run by itself. A text of fewer than ``min_lines``
    lines goes whole if an earlier text consists of the same lines, so no copy stays for being short.

    Earlier means in a document with a smaller id, or ending before it begins in the same one; the
    first occurrence stays. Runs are judged on the input. Lines end at line feeds and are measured, and compared
    by 64-bit hashes, without the spaces, tabs and carriage returns around them. Blank lines neither count
    nor interrupt a run, and go with the run around them. Fingerprints span ``gram_lines`` lines, which
    affects only the amount of work.

    ``removed_column`` is added, with the deleted lines' numbers from 0. Every row is kept, a null text stays
    null, and repeated rows are one document with one result. Null ids come last. Texts of any length count
    whole, empty texts and tables stay empty, and only a column named like ``removed_column`` is replaced.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines.")
    with temporary_folder(documents.sparkSession, "line-runs") as folder:
        fingerprints = settle(
            _compute_fingerprints(documents, min_lines, gram_lines, long_chars),
            "fingerprints",
            folder,
        )
        recurring = (
            fingerprints.groupBy("fingerprint")
            .count()
            .filter(col("count") > 1)
            .select("fingerprint")
        )
        matches = fingerprints.join(
            settle(recurring, "recurring", folder), "fingerprint", "left_semi"
        )
        runs = settle(_extend_matches(matches, min_lines), "runs", folder)

        # Each occurrence meets only the first of its kind, so a run that is everywhere makes no pairs.
        firsts = runs.groupBy("run").agg(
            F.min(struct("key", col("last").alias("line"))).alias("first_end")
        )
        later = runs.join(settle(firsts, "firsts", folder), "run")
        later = later.filter(
            struct("key", col("first").alias("line")) > col("first_end")
        )
        lines = later.select("key", explode(sequence("first", "last")).alias("line"))
        removed = settle(
            lines.groupBy("key").agg(sort_array(collect_set("line")).alias("lines")),
            "repeated-lines",
        )

    name = unused_column_name(documents, "repeated")
    remaining = bind(
        split(text_of(), "\n"), lambda lines: _remove_lines(lines, col(name))
    )
    results = {
        "text": when(col(name).isNotNull(), remaining).otherwise(col("text")),
        removed_column: coalesce(col(name), array()),
    }
    return join_findings(documents, removed, name).withColumns(results).drop(name)


def _compute_fingerprints(
    documents: DataFrame, min_lines: int, gram_lines: int, long_chars: int
) -> DataFrame:
    """One row per selected gram, long line and short text, with the numbered line hashes it can be extended over."""
    reach = min_lines - gram_lines

    def numbered(line: Column, number: Column) -> Column:
        content = btrim(line, lit(" \t\r"))
        is_long = length(content) >= long_chars
        return struct(
            xxhash64(content).alias("hash"),
            number.alias("number"),
            is_long.alias("is_long"),
        )

    def entry(fingerprint: Column, context: Column) -> Column:
        return struct(fingerprint.alias("fingerprint"), context.alias("context"))

    def select(lines: Column) -> Column:
        def gram(start: Column) -> Column:
            hashes = (lines[start + step]["hash"] for step in range(gram_lines))
            return struct(xxhash64(*hashes).alias("hash"), (-start).alias("rightmost"))

        def minima(grams: Column) -> Column:
            windows = sequence(lit(1), size(grams) - reach)
            chosen = transform(
                windows,
                lambda start: -array_min(F.slice(grams, start, reach + 1))["rightmost"],
            )
            return transform(
                array_distinct(chosen), lambda at: in_context(grams[at]["hash"], at)
            )

        def in_context(fingerprint: Column, at: Column) -> Column:
            start = greatest(at - reach, lit(0))
            return entry(fingerprint, F.slice(lines, start + 1, at + min_lines - start))

        grams = transform(sequence(lit(0), size(lines) - gram_lines), gram)
        whole = array(entry(xxhash64(lines["hash"]), lines))
        selected = when(size(lines) >= min_lines, bind(grams, minima)).when(
            size(lines) > 0, whole
        )
        long_lines = F.filter(lines, lambda line: line["is_long"])
        return concat(
            selected,
            transform(long_lines, lambda line: entry(line["hash"], array(line))),
        )

    hashed = transform(split(text_of(), "\n"), numbered)
    blank = xxhash64(lit(""))
    filled = F.filter(hashed, lambda line: line["hash"] != blank)
    keyed = documents.select(document_key().alias("key"), "text")
    return keyed.select("key", inline(bind(filled, select)))


def _extend_matches(matches: DataFrame, min_lines: int) -> DataFrame:
    """Extend each match to ``min_lines`` lines by every split between left and right.

    Two positions agree that far exactly if they get the same ``run``. A longer match goes on through the
    next fingerprints, whose extensions overlap these. The context of a long line or a short text is one run as it is.
    """
    starts = sequence(lit(1), greatest(size("context") - min_lines + 1, lit(1)))
    extensions = transform(starts, lambda start: F.slice("context", start, min_lines))
    lines = col("lines")
    return matches.select("key", explode(extensions).alias("lines")).select(
        "key",
        lines["hash"].alias("run"),
        lines[0]["number"].alias("first"),
        element_at(lines, -1)["number"].alias("last"),
    )


def _remove_lines(lines: Column, numbers: Column) -> Column:
    kept = array_except(sequence(lit(0), size(lines) - 1), numbers)
    return array_join(transform(kept, lambda number: lines[number]), "\n")
