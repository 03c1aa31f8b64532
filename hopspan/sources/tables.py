"""Plain Parquet tables. The built-in jobs read each input from ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hopspan.plans.staging import publishing, staging_scope

SCHEMAS = {
    "account_reviews": "id string, is_fake boolean, reviewed_at timestamp_ntz",
    "alias_links": "src string, dst string",
    "contacts": (
        "contact_id bigint, src string, dst string, channel string,"
        " sent_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "distance_reports": (
        "report_id bigint, id string, origin string, reported_at timestamp_ntz,"
        " entries array<struct<neighbor: string, distance: smallint>>"
    ),
    "edge_lines": "line_id bigint, file_name string, line string",
    "friend_invites": (
        "invite_id bigint, src string, dst string, sent_at timestamp_ntz, accepted boolean"
    ),
    "friendship_changes": (
        "change_id bigint, src string, dst string, change_type string,"
        " changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "friendships": "src string, dst string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
    "members": (
        "id string, account_status string, home_area string, birth_year int,"
        " interests array<string>, joined_at timestamp_ntz"
    ),
    "pair_requests": (
        "request_id bigint, src string, dst string, max_hops int, requested_at timestamp_ntz"
    ),
    "service_accounts": "id string, service_kind string",
    "watchlists": "list_name string, id string, listed_at timestamp_ntz",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return that table. Fails if ``path`` exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_table(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Publish the result of ``build_fn`` like ``publish_table``, then delete its staging tables.

    The table appears at ``path`` only once it is complete.
    """
    with staging_scope(spark), publishing(spark, path) as (temp_path,):
        (df := build_fn()).write.parquet(temp_path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
