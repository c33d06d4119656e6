"""Named parquet tables under one root folder.

Each table is read lazily; Catalyst prunes columns and pushes filters into the
parquet scan, so a reader never selects columns itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from capwise.sources.financials import no_financials

# The project's input tables.
PLAYER_WEEKS = "player_weeks"
PLAY_EVENTS = "play_events"
FEED_DOCUMENTS = "feed_documents"
CONTRACT_TERMS = "contract_terms"
DIM_PLAYERS = "dim_players"
FACT_PERFORMANCE = "fact_performance"
FACT_CONTRACTS = "fact_contracts"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the input tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def player_weeks(self) -> DataFrame:
        return self.read(PLAYER_WEEKS)

    def play_events(self) -> DataFrame:
        return self.read(PLAY_EVENTS)

    def feed_documents(self) -> DataFrame:
        return self.read(FEED_DOCUMENTS)

    def contract_terms(self) -> DataFrame:
        """The financials table; without one, no lines, so that signings have null money."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(table_path(self.root, CONTRACT_TERMS))
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return no_financials(self.spark)
        return self.read(CONTRACT_TERMS)

    def dim_players(self) -> DataFrame:
        return self.read(DIM_PLAYERS)

    def fact_performance(self) -> DataFrame:
        return self.read(FACT_PERFORMANCE)

    def fact_contracts(self) -> DataFrame:
        return self.read(FACT_CONTRACTS)
