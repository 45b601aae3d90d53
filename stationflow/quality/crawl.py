"""Data quality checks for a crawl: missed stations, broken pagination and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    map_filter,
    map_keys,
    min_by,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from stationflow.functions.json_text import is_json_object
from stationflow.operators.chains import walk_chains
from stationflow.operators.headers import arrival_order
from stationflow.operators.joins import join_lookup
from stationflow.operators.keys import REQUEST_KEY, distinct_station_ids
from stationflow.operators.records import (
    is_accepted,
    parse_page_summary,
    filter_accepted_responses,
)
from stationflow.storage import materialize


def find_missed_stations(
    stations: DataFrame, observation_responses: DataFrame
) -> DataFrame:
    """Return each run's listed stations that were ``not_requested`` or had a request that ``failed`` on every attempt.

    A request succeeded if any attempt returned status 200 and a JSON object, even an empty one.
    """
    succeeded = is_accepted() & is_json_object(col("body"))
    requests = observation_responses.groupBy(*REQUEST_KEY, "url").agg(
        (~bool_or(succeeded)).alias("failed"), count("*").alias("attempts")
    )
    failure_stats = requests.groupBy(*REQUEST_KEY).agg(
        count_if("failed").alias("failures"),
        F.sum(when(col("failed"), col("attempts"))).alias("attempts"),
    )
    failure_count = col("failures")
    missed_stations = (
        distinct_station_ids(stations)
        .join(failure_stats, REQUEST_KEY, "left")
        .filter(~failure_count.eqNullSafe(0))
    )
    return missed_stations.select(
        "run_ts",
        col("request_key").alias("stationId"),
        when(failure_count.isNull(), "not_requested")
        .otherwise("failed")
        .alias("cause"),
        zeroifnull(failure_count).alias("failed_requests"),
        zeroifnull("attempts").alias("failed_attempts"),
    )


def detect_field_drift(
    records: DataFrame, group_columns: Sequence[str] = ("run_ts",)
) -> DataFrame:
    """Count each field's occurrences and nulls per group, and flag whether the group's first record contains it.

    A field that is not ``in_header`` is dropped when the header is inferred from the first record.
    """
    null_names = map_keys(map_filter("record", lambda _, value: value.isNull()))
    schema_counts = records.groupBy(
        *group_columns,
        map_keys("record").alias("names"),
        null_names.alias("null_names"),
    ).agg(count("*").alias("records"), F.min(arrival_order()).alias("first"))
    schema_counts = materialize(schema_counts, "shapes")
    group_stats = schema_counts.groupBy(*group_columns).agg(
        F.sum("records").alias("run_records"), min_by("names", "first").alias("header")
    )
    field_stats = (
        schema_counts.withColumn("field_name", explode(array_distinct("names")))
        .withColumn(
            "nulls",
            when(
                array_contains("null_names", col("field_name")), col("records")
            ).otherwise(0),
        )
        .groupBy(*group_columns, "field_name")
        .agg(F.sum("records").alias("present"), F.sum("nulls").alias("null_values"))
    )
    in_header = array_contains("header", col("field_name")).alias("in_header")
    return join_lookup(field_stats, group_stats, list(group_columns)).select(
        *group_columns, "field_name", "run_records", "present", "null_values", in_header
    )


def summarize_page_chains(
    responses: DataFrame, group_columns: Sequence[str] = ("run_ts",)
) -> DataFrame:
    """Return one row per pagination chain in each group: ``first_url, last_url, pages, features, ending``.

    A page is the first valid response for a URL. A chain starts at each page with no incoming next
    link. It is ``complete`` if its last page has no next link, ``broken`` if that link has no valid
    response, and a ``loop`` if it points back into the chain.
    """
    parsed_responses = filter_accepted_responses(responses).select(
        *group_columns,
        "url",
        "response_id",
        parse_page_summary(col("body")).alias("page"),
    )
    first_valid_page = min_by(
        "page", when(col("page").isNotNull(), col("response_id"))
    ).alias("page")
    pages = (
        parsed_responses.groupBy(*group_columns, "url")
        .agg(first_valid_page)
        .filter(col("page").isNotNull())
    )
    # The generated ids are stable once materialized, and much cheaper to shuffle than URLs.
    pages = materialize(
        pages.select(
            monotonically_increasing_id().alias("node"), *group_columns, "url", "page.*"
        ),
        "pages",
    )

    targets = pages.select(
        *group_columns, col("url").alias("next_url"), col("node").alias("next")
    )
    links = pages.join(targets, [*group_columns, "next_url"]).select("node", "next")
    nodes = materialize(
        pages.select("node", col("features").alias("weight")).join(
            links, "node", "left"
        ),
        "links",
    )
    first_pages = pages.join(
        nodes.select(col("next").alias("node")).distinct(), "node", "left_anti"
    )

    chains = walk_chains(
        nodes, first_pages.select("node", *group_columns, col("url").alias("first_url"))
    )
    last_pages = pages.select(
        col("node").alias("last"), col("url").alias("last_url"), "next_url"
    )
    chain_status = (
        when(col("loops"), "loop")
        .when(col("next_url").isNull(), "complete")
        .otherwise("broken")
    )
    return chains.join(last_pages, "last").select(
        *group_columns,
        "first_url",
        "last_url",
        col("length").alias("pages"),
        col("total_weight").alias("features"),
        chain_status.alias("ending"),
    )
