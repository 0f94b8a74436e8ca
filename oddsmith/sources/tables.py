"""Landed tables: one Parquet table per feed under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oddsmith.sources import readers, schemas

FEEDS = (
    "jurisdictions",
    "market_docs",
    "odds_boards",
    "polls",
    "poll_averages",
    "forecast_toplines",
    "forecast_archives",
    "results",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one landed table. Market documents are read with their declared nested schema."""
    reader = spark.read
    if name == "market_docs":
        reader = reader.schema(schemas.MARKET_DOC)
    return reader.parquet(table_path(folder, name))


class Feeds:
    """Lazy access to the landed tables of one folder: ``Feeds(spark, folder).polls``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FEEDS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


class RawFeeds(Feeds):
    """Feeds as downloaded, each in ``<folder>/<table>/``: JSON pages (``market_docs``), headed
    CSV (``odds_boards``, ``polls``, ``poll_averages``, ``forecast_toplines``) and zip files
    (``forecast_archives``). With ``page_lines``, JSON files hold one page per line.
    Other tables are Parquet, as in ``Feeds``."""

    def __init__(self, spark: SparkSession, folder: str, page_lines: bool = False):
        super().__init__(spark, folder)
        self.page_lines = page_lines

    def _read(self, name: str) -> DataFrame:
        path = os.path.join(self.folder, name)
        if name == "market_docs":
            return readers.read_market_snapshots(self.spark, path, multi_line=not self.page_lines)
        if name == "odds_boards":
            return readers.read_odds_board(self.spark, path)
        if name == "polls":
            return readers.read_feed_csv(self.spark, path, schemas.POLL_COLUMNS)
        if name == "poll_averages":
            return readers.read_feed_csv(self.spark, path, schemas.POLL_AVERAGE_COLUMNS)
        if name == "forecast_toplines":
            return readers.read_feed_csv(self.spark, path, schemas.FORECAST_COLUMNS)
        if name == "forecast_archives":
            return readers.read_archives(self.spark, path)
        return super()._read(name)
