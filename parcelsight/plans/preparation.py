"""Preparation jobs that write the cleaned tables every analysis reads.

Each job writes under the session's storage root (see ``session.storage_root``)
and returns the table as read back, so the result proves the write. Re-running a
job publishes a new version that replaces the earlier one for every reader;
quarantine outputs sit next to the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning
from ..session import dataset_key, storage_root
from ..sources import schemas
from ..sources.tables import Tables, current_table, publish_table


def tables_root(spark: SparkSession, base_dir: str) -> str:
    """Where the cleaned tables of the raw tables in ``base_dir`` are published."""
    return os.path.join(storage_root(spark), "tables", dataset_key(base_dir))


def _replace(spark: SparkSession, base_dir: str, df: DataFrame, name: str, schema=None) -> DataFrame:
    """Publish ``df`` as the new version of ``name`` and return that version as read back."""
    root = tables_root(spark, base_dir)
    publish_table(df, root, name)
    return current_table(spark, root, name, schema)


def run_clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lines table (sentinels nulled, repeated rows kept once)."""
    return _replace(spark, base_dir, Tables(spark, base_dir).lines, "lines", schemas.LINES)


def run_clean_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed deliveries table and, next to it, the quarantine of unparseable measures."""
    raw = Tables(spark, base_dir).raw("raw_deliveries")
    _replace(spark, base_dir, cleaning.delivery_quarantine(raw), "deliveries_quarantine")
    return _replace(spark, base_dir, cleaning.clean_deliveries(raw), "deliveries", schemas.DELIVERIES)


def run_normalize_recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write recipe_items and quarantine list elements that are not integers."""
    raw = Tables(spark, base_dir).raw("recipes")
    _replace(spark, base_dir, cleaning.recipe_quarantine(raw), "recipe_items_quarantine")
    return _replace(spark, base_dir, cleaning.normalize_recipes(raw), "recipe_items", schemas.RECIPE_ITEMS)


def run_load_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the valid ratings table; NULL and out-of-range scores go to quarantine."""
    raw = Tables(spark, base_dir).raw("ratings")
    _replace(spark, base_dir, cleaning.rating_quarantine(raw), "ratings_quarantine")
    return _replace(spark, base_dir, cleaning.valid_ratings(raw), "ratings", schemas.RATINGS)


def run_clean_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the courier register with one row per courier."""
    return _replace(spark, base_dir, Tables(spark, base_dir).couriers, "couriers", schemas.COURIERS)


def run_lines_with_parsed_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with their exclusion and extra lists as integer arrays."""
    return cleaning.lines_with_parsed_lists(Tables(spark, base_dir).lines)
