"""Where a flow keeps its tables, checkpoints and file-backed topics.

A ``Warehouse`` names the three layers of the flow (raw, staging, marts) and places
their databases, the stream checkpoints and the topic folders under one root, so that
a table and the checkpoint that feeds it are kept, moved and restored together.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

RAW = "raw"
STAGING = "raw_staging"
MARTS = "raw_marts"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # a Connect session has no SparkContext
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder all executors share")
    return root.rstrip("/")


@dataclass(frozen=True)
class Warehouse:
    """Names and locations of one deployment of the flow.

    ``suffix`` is appended to every database name; an empty suffix gives the names
    ``raw``, ``raw_staging`` and ``raw_marts``.
    """

    root: str
    suffix: str = ""

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse under the shared root with its own database names."""
        tag = uuid.uuid4().hex[:12]
        return cls(root=f"{shared_root(spark)}/recordflow/{label}-{tag}", suffix=f"_{tag}")

    def database(self, layer: str) -> str:
        return f"{layer}{self.suffix}"

    def database_location(self, layer: str) -> str:
        return f"{self.root}/{self.database(layer)}.db"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def checkpoint(self, layer: str, name: str) -> str:
        """The checkpoint of the stream that feeds ``layer.name``, kept beside that table."""
        return f"{self.database_location(layer)}/_checkpoints/{name}"

    def topic_path(self, topic: str) -> str:
        """Folder of a file-backed topic."""
        return f"{self.root}/topics/{topic}"

    def scratch(self, name: str) -> str:
        """A folder for intermediate results of this warehouse's jobs."""
        return f"{self.root}/work/{name}"

    # Tables of the user and chart flows.
    @property
    def raw_users(self) -> str:
        return self.table(RAW, "dev_api_data")

    @property
    def raw_chart(self) -> str:
        return self.table(RAW, "daily")

    @property
    def staging(self) -> str:
        return self.table(STAGING, "stg_raw")

    @property
    def dim_users(self) -> str:
        return self.table(MARTS, "dim_users")

    @property
    def streamed_dim_users(self) -> str:
        """The user dimension that a stream appends to; the refreshed one is replaced whole."""
        return self.table(MARTS, "dim_users_streamed")

    @property
    def country_counts(self) -> str:
        return self.table(MARTS, "fct_country_count")

    @property
    def current_users(self) -> str:
        return self.table(MARTS, "current_users")
