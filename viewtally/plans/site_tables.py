"""The stored tables of a site: files by day, and versions that readers switch to at once.

A job writes the days it changes into new folders and then publishes a list of
the folder that holds each day. Readers open the newest list, so they see all of
a job's changes or none; a job that fails leaves the last version in place, and
a report on one day reads that day's files alone. No file is changed or removed.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewtally.operators import addresses, folds
from viewtally.plans import store
from viewtally.sources import schemas

WHOLE = ""  # the one entry of a table that has no days
DAY = {"hits": "date", "block_events": "date", "views": "date", "referrers": "date", "geo": "date",
       "visitors": "day", "sessions": "day", "unblocks": "date", "read_limits": "date"}
HASHED = ("hits", "visitors", "read_limits")  # every hash in them is one that the ingest job made
# In the files of "hits", a visitor hash that equals the address hash is NULL; ``SiteTables.read`` puts it back.
SCHEMAS = {
    "hits": schemas.JUDGED_HITS, "block_events": schemas.BLOCK_EVENTS, "views": schemas.VIEWS, "referrers": schemas.REFERRERS,
    "geo": schemas.GEO, "visitors": schemas.VISITORS, "sessions": schemas.SESSIONS, "counters": schemas.COUNTERS,
    "ip_ranges": schemas.IP_RANGES, "ip_ranges_rejected": None, "not_found": schemas.NOT_FOUND,
    "unblocks": schemas.UNBLOCKS, "read_limits": schemas.READ_LIMITS, "last_logged": schemas.LAST_LOGGED,
}


class SiteTables:
    """One line of versions of a site's tables below ``root``.

    Changes are made with :meth:`write` and :meth:`drop_days`, are seen by this
    object's :meth:`read` at once, and by others after :meth:`publish`. ``branch``
    names a line of its own, which starts from what :meth:`fork` found.
    """

    def __init__(self, spark: SparkSession, root: str, branch: str = "main") -> None:
        self.spark, self.root, self.branch = spark, root, branch
        published = store.names(spark, self._versions())
        self.version = int(published[-1].removesuffix(".json")) if published else 0
        self.days: dict[str, dict[str, str]] = json.loads(
            store.read_text(spark, os.path.join(self._versions(), published[-1]))) if published else {}

    def _versions(self) -> str:
        return os.path.join(self.root, "versions", self.branch)

    def fork(self, branch: str) -> SiteTables:
        """The same tables as the start of another line, which later changes here do not reach."""
        other = SiteTables(self.spark, self.root, branch)
        other.days = {name: dict(days) for name, days in self.days.items()}
        return other

    def publish(self) -> None:
        """Let readers see the tables as they are now. Fails when another job has published since this one began."""
        text = json.dumps(self.days, sort_keys=True)
        store.write_text_once(self.spark, os.path.join(self._versions(), f"{self.version + 1:09d}.json"), text)
        self.version += 1

    def write(self, name: str, rows: DataFrame, replaced: Iterable[str] = (), sort_by: tuple[str, ...] = (),
              dealt: bool = False) -> None:
        """Store ``rows`` in place of the days they have and of the days ``replaced`` (all of a table without days).

        Rows that are ``dealt`` to tasks by day already are not shuffled again.
        """
        run = f"run={uuid.uuid4().hex[:12]}"
        path = os.path.join(self.root, name, run)
        day = DAY.get(name)
        if day is None:
            rows.write.parquet(path, compression=store.CODEC)
            self.days[name] = {WHOLE: run}
            return
        hashed = name in HASHED
        rows = folds.lags(addresses.packed(rows)) if hashed else rows
        rows = (rows if dealt else rows.hint("rebalance", day)).sortWithinPartitions(day, *sort_by)
        (addresses.once(addresses.unpacked(folds.lags(rows))) if hashed else rows).write.partitionBy(day).parquet(path, compression=store.CODEC)
        kept = self.drop_days(name, replaced)
        kept.update({folder.removeprefix(f"{day}="): run for folder in store.names(self.spark, path) if "=" in folder})

    def drop_days(self, name: str, days: Iterable[str]) -> dict[str, str]:
        """Take days out of a table."""
        gone = set(days)
        self.days[name] = {d: run for d, run in self.days.get(name, {}).items() if d not in gone}
        return self.days[name]

    def days_from(self, name: str, first: dt.date | str) -> list[str]:
        return [d for d in self.days.get(name, {}) if d >= str(first)]

    def read(self, name: str, days: Iterable[str] | None = None, more: T.StructType | None = None) -> DataFrame:
        """A table, or some of its days. Columns that tell the day prune the files that a filter reads.

        ``more`` names columns that the files have besides those of the table.
        """
        schema, day = SCHEMAS[name], DAY.get(name)
        if more is not None:
            schema = T.StructType([*schema.fields, *more.fields])
        if day == "date" and "date" not in schema.names:
            schema = T.StructType([*schema.fields, T.StructField("date", T.DateType())])
        held = self.days.get(name, {})
        chosen = sorted(held if days is None else set(days) & set(held))
        if not chosen:
            return self.spark.createDataFrame([], schema)
        paths = [os.path.join(self.root, name, held[d], *([f"{day}={d}"] if day else [])) for d in chosen]
        reader = self.spark.read.option("basePath", os.path.join(self.root, name))
        if schema is None:
            return reader.parquet(*paths).drop("run")
        return addresses.repeated(reader.schema(schema).parquet(*paths).select(*schema.names))
