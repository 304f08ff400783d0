"""A fleet context: typed feeds of one data folder plus the derived frames.

Every job builds a :class:`Fleet` and asks it for the frames it needs.  The
frames are built once per context, so a report that needs both detections
and incidents shares one plan for the findings.

Detections and correlation-id groups feed several branches of the incident
plan (links, time clusters and two roll-ups).  Left lazy, each branch would
rescan every feed and rerun every rule, so both are pinned with a reliable
checkpoint in the session's checkpoint folder: the rules run once, and the
lineage stays short if an executor is lost.  Detections are at most one row
per (anomaly type, source, ATM), so the pinned table is small next to the
feeds; id groups hold one row per multi-source correlation id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import correlate, detections, rules
from fleetlens.session import ensure_checkpoint_dir, prepare
from fleetlens.sources.contracts import CODES
from fleetlens.sources.feeds import FleetData

RULE_SOURCES = ("ATMA", "ATMH", "TERM", "KAFK", "WINOS", "GCP")


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Fleet(FleetData):
    def __init__(self, spark: SparkSession, data_dir: str,
                 thresholds: rules.Thresholds = rules.Thresholds(),
                 run_ts: dt.datetime | None = None):
        super().__init__(prepare(spark), data_dir)
        self.thresholds = thresholds
        self.run_ts = run_ts or utc_now()
        self._cache: dict[object, DataFrame] = {}

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def pin(self, df: DataFrame) -> DataFrame:
        """Compute a small frame once that several branches of a plan read."""
        ensure_checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    def typed_map(self, codes=CODES) -> dict[str, DataFrame]:
        return {c: self.typed(c) for c in codes}

    def findings(self, types=rules.DEFAULT_TYPES) -> DataFrame:
        types = tuple(types)
        sources = tuple(sorted({r.source for r in rules.RULES if r.anomaly_type in types}))
        return self._memo(("findings", types), lambda: rules.findings(
            self.typed_map(sources), types, self.thresholds))

    def detections(self) -> DataFrame:
        return self._memo("detections", lambda: self.pin(detections.summarise(self.findings(), self.run_ts)))

    def use_detections(self, dets: DataFrame) -> "Fleet":
        """Derive links and incidents from a given (for example stored) table."""
        for key in [k for k in self._cache if k != "findings" and not (isinstance(k, tuple) and k[0] == "findings")]:
            del self._cache[key]
        self._cache["detections"] = dets
        return self

    def links(self) -> DataFrame:
        return self._memo("links", lambda: correlate.detection_links(
            self.detections(), self.typed_map(correlate.LINKED_SOURCES)))

    def id_groups(self) -> DataFrame:
        def build() -> DataFrame:
            ids = self.pin(correlate.id_places(correlate.seen_ids(self.typed_map(correlate.LINKED_SOURCES))))
            groups = correlate.place_groups(ids.select("places").distinct(), self.detections())
            return self.pin(correlate.correlate_by_id(ids, groups))

        return self._memo("id_groups", build)

    def time_clusters(self, window_seconds: int = 300) -> DataFrame:
        return self._memo(("time", window_seconds), lambda: correlate.correlate_by_time(
            self.detections(), self.id_groups(), window_seconds))

    def incidents(self, window_seconds: int = 300) -> DataFrame:
        return self._memo(("incidents", window_seconds), lambda: correlate.incidents(
            self.detections(), self.id_groups(), self.time_clusters(window_seconds), self.run_ts))
