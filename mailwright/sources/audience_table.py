"""The audience table, partitioned by campaign and bucketed by member."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.session import side_by_side, with_settings
from mailwright.sources import files
from mailwright.sources.scans import scan_campaign, estimate_size_bytes
from mailwright.sources.schemas import SCHEMAS
from mailwright.sources.store import Version
from mailwright.sources.warehouse import CLEARED, BucketSpec, CatalogTable

AUDIENCE_VIEW = "stored_audience"
BUCKETS_SETTING = "spark.mailwright.audience.buckets"
ROWS_PER_BUCKET = 500_000

_CAMPAIGN = "sales_campaign_id"
_PHASE_COUNTS = "phase_counts"
_STOPPED = "stopped"
_STOPPED_SCHEMA = "uid bigint, stopped_by string, stopped_at timestamp_ntz"


class AudienceTable(CatalogTable):
    """The table at ``<folder>/campaign_audience``, published as the view ``stored_audience``.

    It holds the campaigns changed by jobs, plus a copy of the remaining source campaigns. Only the
    changed campaigns are overlaid on a source, and the copy is refreshed when the source files
    change, so stale rows never mask newer ones.

    The first write fixes the bucket count: ``spark.mailwright.audience.buckets`` if set, otherwise
    one per ``ROWS_PER_BUCKET`` rows of the largest campaign, but at least the smaller of the core
    count and the table size in megabytes. Joins on ``uid`` then avoid shuffling these wide rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        root = f"{folder}/campaign_audience"
        super().__init__(spark, root, SCHEMAS["campaign_audience"], by=F.col(_CAMPAIGN))
        self._first_buckets = 2

    @property
    def buckets(self) -> BucketSpec:
        return BucketSpec("uid", self.notes().get("buckets", self._first_buckets))

    def changed(self) -> list[int]:
        """Return the IDs of campaigns that a job has loaded, built or corrected."""
        return self.notes().get("changed", [])

    def read_campaign(self, campaign_id: int | None) -> DataFrame:
        return scan_campaign(self.read(), campaign_id)

    def present_rows(self, campaign_id: int | None, source: DataFrame) -> DataFrame:
        """Return a campaign's stored rows if a job has changed it, otherwise its source rows."""
        is_changed = campaign_id in self.changed()
        return (
            self.read_campaign(campaign_id)
            if is_changed
            else scan_campaign(source, campaign_id)
        )

    def laid_over(self, source: DataFrame) -> DataFrame:
        """Return ``source`` with changed campaigns replaced by their stored rows."""
        is_changed = F.col(_CAMPAIGN).isin(self.changed())
        return source.filter(~is_changed).unionByName(self.read().filter(is_changed))

    def step_on_present_rows(self, step: str) -> str:
        """Return an idempotency key for ``step``, scoped to the latest table version."""
        latest = self.latest()
        return f"{step} on {latest and latest.name}"

    def load(self, pools: DataFrame) -> Version:
        """Atomically overwrite the campaigns present in ``pools``."""
        self._size_for(pools)

        def write(version: Version) -> dict:
            self.write(pools, version)
            loaded_ids = [
                int(partition.partition("=")[2]) for partition in self.written(version)
            ]
            return self._carried(loaded_ids) | {"loaded": loaded_ids}

        return self.commit(write)

    def store(
        self,
        campaign_id: int,
        write_campaign: Callable[[Version], dict | None],
        source: DataFrame,
        once: str | None = None,
    ) -> DataFrame:
        """Commit the rows and metadata from ``write_campaign`` with the source's other campaigns.

        Returns the campaign's current rows. If the step was already committed, these include any
        later corrections. Loading a new pool causes the step to run again.
        """
        self._size_for(source)
        loads = (
            v
            for v in self.newest_first()
            if campaign_id in self.notes(v).get("loaded", ())
        )
        idempotency_key = (
            once and f"{once} after {next((load.name for load in loads), None)}"
        )

        def write(version: Version) -> dict:
            metadata, source_digest = self._carried([campaign_id]), self._origin(source)
            cleared_partitions = {f"{_CAMPAIGN}={campaign_id}"}
            with side_by_side(self.spark) as submit:
                if source_digest != metadata["origin"]:
                    retained = {
                        f"{_CAMPAIGN}={changed}" for changed in metadata["changed"]
                    }
                    cleared_partitions |= set(self.partitions()) - retained
                    submit(self._copy_others, source, metadata["changed"], version)
                metadata |= write_campaign(version) or {}
            return metadata | {
                "origin": source_digest,
                CLEARED: sorted(cleared_partitions),
            }

        self.commit(write, idempotency_key)
        return self.read_campaign(campaign_id)

    def update(
        self,
        campaign_id: int | None,
        transform: Callable[[DataFrame], DataFrame],
        source: DataFrame,
    ) -> DataFrame:
        """Apply ``transform`` to one campaign's rows, commit the result and return the stored rows.

        If it adds ``stopped_by`` and ``stopped_at``, members with a non-null ``stopped_by`` are
        recorded in the same commit. If ``campaign_id`` is None, nothing is written and the result
        is empty.
        """
        if campaign_id is None:
            return self.empty()

        def write(version: Version) -> dict:
            # Match the bucket count, or Spark would shuffle the join side with fewer partitions.
            with with_settings(
                self.spark, {"spark.sql.shuffle.partitions": self.buckets.count}
            ):
                rows = transform(self.present_rows(campaign_id, source))
                audit_cols = [
                    name
                    for name in ("stopped_by", "stopped_at")
                    if name in rows.columns
                ]
                written = self.write(rows, version, also=audit_cols, by_bucket=True)
            if audit_cols:
                suppressed = written.select("uid", *audit_cols).dropna(
                    subset="stopped_by"
                )
                suppressed.write.parquet(f"{version.path}/{_STOPPED}")
            return {"updated": campaign_id, _STOPPED: bool(audit_cols)}

        return self.store(campaign_id, write, source)

    def stopped_members(self, campaign_id: int | None) -> DataFrame:
        """Return audit rows for members suppressed since the campaign's last build or load."""
        history = (
            (version, self.notes(version)) for version in self._history(campaign_id)
        )
        updates = takewhile(
            lambda entry: entry[1].get("updated") == campaign_id, history
        )
        paths = (
            f"{v.path}/{_STOPPED}" for v, metadata in updates if metadata[_STOPPED]
        )
        return self.spark.read.schema(_STOPPED_SCHEMA).parquet(*paths)

    def record_build(
        self, campaign_id: int, phase_counts: DataFrame, version: Version
    ) -> dict:
        """Write a build's phase counts to its version and return the metadata that locates them."""
        phase_counts.write.parquet(f"{version.path}/{_PHASE_COUNTS}")
        return {"built": campaign_id}

    def last_build(self, campaign_id: int) -> Version:
        """Return the version of a campaign's latest build, ignoring later corrections."""
        for version in self.newest_first():
            if self.notes(version).get("built") == campaign_id:
                return version
        raise LookupError(f"campaign {campaign_id} has not been built in {self.root}")

    def phase_counts(self, campaign_id: int) -> DataFrame:
        """Read the counts recorded after each phase of a campaign's latest build."""
        return self.spark.read.parquet(
            f"{self.last_build(campaign_id).path}/{_PHASE_COUNTS}"
        )

    def commit(
        self, write: Callable[[Version], dict | None], once: str | None = None
    ) -> Version:
        version = super().commit(write, once)
        self.publish(AUDIENCE_VIEW)
        return version

    def _size_for(self, rows: DataFrame) -> None:
        if num_buckets := self.notes().get("buckets") or self.spark.conf.get(
            BUCKETS_SETTING, None
        ):
            self._first_buckets = int(num_buckets)
            return
        cores = self.spark.sparkContext.defaultParallelism
        size_mb = estimate_size_bytes(rows) >> 20
        max_rows = rows.groupBy(_CAMPAIGN).count().agg(F.max("count")).first()[0] or 0
        self._first_buckets = max(
            math.ceil(max_rows / ROWS_PER_BUCKET), min(cores, size_mb), 2
        )

    def _history(self, campaign_id: int | None) -> Iterable[Version]:
        partition = f"{_CAMPAIGN}={campaign_id}"
        return (
            version
            for version in self.newest_first()
            if partition in self.written(version)
        )

    def _carried(self, changed: Iterable[int]) -> dict:
        """Return the metadata that a new version inherits, merging in the ``changed`` campaigns."""
        metadata = self.notes()
        return {
            "changed": sorted({*metadata.get("changed", []), *changed}),
            "origin": metadata.get("origin"),
            "buckets": self.buckets.count,
        }

    def _copy_others(
        self, source: DataFrame, changed: list[int], version: Version
    ) -> None:
        self.write(source.filter(~F.col(_CAMPAIGN).isin(changed)), version)

    def _origin(self, source: DataFrame) -> str:
        """Return a digest of the source's input files, excluding this table's overlay files."""
        version_names = {version.name for version in self.committed()}
        external_paths = (
            p for p in source.inputFiles() if version_names.isdisjoint(p.split("/"))
        )
        return files.signature(self.spark, external_paths)
