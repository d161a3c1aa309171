"""Where jobs keep their tables: the lake layout and the shared work folder."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory). A local
    session without one gets a fresh temporary folder; a cluster session without one is an
    error, because a machine-local folder is not visible to every executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="ridelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark).rstrip('/')}/ridelake/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Lake:
    """Layout of the bronze, silver, gold, quarantine, report, warehouse and stream tables under ``root``."""

    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_trips(self) -> str:
        return self._p("bronze", "taxi")

    @property
    def bronze_weather(self) -> str:
        return self._p("bronze", "weather")

    @property
    def landing_log(self) -> str:
        return self._p("bronze", "landing_log")

    @property
    def silver_trips(self) -> str:
        return self._p("silver", "taxi_clean")

    @property
    def silver_weather(self) -> str:
        return self._p("silver", "weather_clean")

    @property
    def applied_months(self) -> str:
        return self._p("gold", "_applied_months")

    def gold(self, name: str) -> str:
        return self._p("gold", name)

    def quarantine(self, name: str) -> str:
        return self._p("quarantine", name)

    def report(self, name: str) -> str:
        return self._p("reports", name)

    @property
    def warehouse(self) -> str:
        return self._p("warehouse")

    def stream(self, name: str) -> str:
        return self._p("stream", name)

    def checkpoint(self, name: str) -> str:
        return self._p("_checkpoints", name)


def lake_for(spark: SparkSession, lake_root: str | None, label: str) -> Lake:
    """The lake at ``lake_root``, or a new one in the shared folder when none is given."""
    return Lake(lake_root or new_run_folder(spark, label))
