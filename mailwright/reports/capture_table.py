"""The shared capture table, written by rebuild, merge and streaming jobs and read by reports."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.functions.emails import is_list_build_email
from mailwright.reports import captures
from mailwright.reports.sends import get_campaign_issues
from mailwright.rules import EmailRules
from mailwright.sources.arrivals import PROGRESS_SCHEMA, UnreadBatch
from mailwright.sources.scratch import stage
from mailwright.sources.store import Version, Versions
from mailwright.sources.tables import Tables
from mailwright.sources.warehouse import CatalogTable

logger = logging.getLogger(__name__)

CAPTURES_TABLE = "captures"

_EVIDENCE_SCHEMA = (
    "issue_id bigint, uid bigint, click_date date, send_date date, link_id bigint"
)
_LINKS_SCHEMA = "link_id bigint, issue_id bigint, is_content boolean"


def get_capture_table(spark: SparkSession, root: str) -> CatalogTable:
    """Return the table at ``root`` (``<output folder>/captures``), partitioned by campaign."""
    partition_col = F.crc32("campaign").alias("campaign_hash")
    return CatalogTable(spark, root, captures.CAPTURE_SCHEMA, partition_col)


class CaptureMerger:
    """Incrementally merges new log files into the capture table, matching a full rebuild.

    Progress is tracked by processed file rather than by date, so late-arriving data is picked up.
    Merges are idempotent: duplicate rows have no effect.

    A new row can complete a capture for an earlier row, so intermediate state is persisted in
    ``capture_evidence``: clicked sends and clicks for list-build emails, by issue, and each link's
    issues and content flag. A load reads only the issues affected by its rows or by newly
    identified content links. Changing the rules, or the campaigns or catalog rows of processed
    issues, invalidates this state and causes all files to be reprocessed.
    """

    def __init__(
        self, tables: Tables, folder: str, rules: EmailRules = EmailRules()
    ) -> None:
        self._tables, self._rules = tables, rules
        spark = tables.spark
        state_dir = f"{folder}/capture_evidence"
        self.table = get_capture_table(spark, f"{folder}/{CAPTURES_TABLE}")
        self._evidence = CatalogTable(
            spark, f"{state_dir}/rows", _EVIDENCE_SCHEMA, by=F.col("issue_id")
        )
        self._progress = Versions(spark, f"{state_dir}/progress")

    def catch_up(self, until: date | None = None) -> None:
        """Merge all unprocessed rows, or only those loaded before ``until``.

        Rows without a load date are merged as soon as their file is discovered.
        """
        state = self._valid_state()
        processed_files = self._kept(state, "files", PROGRESS_SCHEMA)
        sends, clicks = (
            UnreadBatch.of(log, self._tables.location(log), processed_files, until)
            for log in ("email_activity", "link_click")
        )
        logger.info(
            "merging %s send and %s click files", sends.file_count, clicks.file_count
        )
        if state and not sends.file_count + clicks.file_count:
            return

        new_rows = stage(self._summarized(sends.rows, clicks.rows))
        known_links = self._kept(state, "links", _LINKS_SCHEMA)
        links = stage(
            known_links.unionByName(new_rows.select(*known_links.columns))
            .groupBy("link_id", "issue_id")
            .agg(F.max("is_content").alias("is_content"))
        )
        content_links = links.filter("is_content").select("link_id").distinct()
        evidence = new_rows.dropna(subset="uid").drop("is_content")
        if state is None:
            self._evidence.replace(evidence)
            self.table.replace(self._captures(evidence, content_links))
        else:
            self._evidence.merge(evidence, DataFrame.distinct)
            new_content_links = content_links.join(
                known_links.filter("is_content"), "link_id", "left_anti"
            )
            reclassified_links = known_links.join(
                new_content_links, "link_id", "left_semi"
            )
            affected_issues = evidence.select("issue_id").union(
                reclassified_links.select("issue_id")
            )
            updates = self._captures(
                self._evidence.read(like=affected_issues), content_links
            )
            self.table.merge(updates, captures.earliest)

        # Commit progress last, so a restart before this point reprocesses the files and their links.
        def write_progress(version: Version) -> dict:
            links.write.parquet(f"{version.path}/links")
            sends.progress.union(clicks.progress).write.parquet(f"{version.path}/files")
            return {"definitions": self._definitions(links)}

        self._progress.commit(write_progress)

    def _valid_state(self) -> Version | None:
        state = self._progress.latest()
        if state is None:
            return None
        current_fingerprint = self._definitions(
            self._kept(state, "links", _LINKS_SCHEMA)
        )
        if self._progress.notes(state)["definitions"] != current_fingerprint:
            logger.warning(
                "emails that were merged are defined differently now; starting over"
            )
            return None
        return state

    def _kept(self, state: Version | None, name: str, schema: str) -> DataFrame:
        paths = [f"{state.path}/{name}"] if state else []
        return self._tables.spark.read.schema(schema).parquet(*paths)

    def _definitions(self, links: DataFrame) -> str:
        """Fingerprint the rules and metadata that determine captures for the processed issues."""
        campaigns = self._tables.campaigns
        issues = self._tables.issues
        emails = get_campaign_issues(
            issues.filter(is_list_build_email(self._rules)), campaigns
        )
        processed = emails.join(links.select("issue_id").distinct(), "issue_id")
        campaign_cols = (
            "campaign",
            "campaign_name",
            "list_build_start_date",
            "end_date",
        )
        metadata = processed.join(
            campaigns.select(F.lower("email_name").alias("tag"), *campaign_cols), "tag"
        )
        digest = metadata.select(
            F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))
        ).first()[0]
        return f"{digest} {self._rules}"

    def _summarized(self, activity: DataFrame, clicks: DataFrame) -> DataFrame:
        """Keep click detail for list-build emails, and aggregate other clicks by issue and link."""
        tables = self._tables
        is_content = captures.has_content_alias(self._rules)
        emails = captures.get_list_build_emails(
            tables.campaigns, tables.issues, self._rules
        )
        link_clicks = clicks.dropna(subset="link_id").withColumnRenamed(
            "user_id", "uid"
        )
        detail_cols = (
            F.when(F.col("is_wanted"), F.col(name)).alias(name)
            for name in ("uid", "click_date", "send_date")
        )
        return (
            activity.filter(captures.has_reported_click())
            .unionByName(link_clicks, allowMissingColumns=True)
            .join(emails.withColumn("is_wanted", F.lit(True)), "issue_id", "left")
            .groupBy("issue_id", "link_id", *detail_cols)
            .agg(F.max(is_content.eqNullSafe(True)).alias("is_content"))
        )

    def _captures(self, evidence: DataFrame, content_links: DataFrame) -> DataFrame:
        sends = evidence.dropna(subset="send_date").withColumn("clicked", F.lit(1))
        content_clicks = captures.get_clicks_on_links(evidence, stage(content_links))
        campaigns = self._tables.campaigns
        issues = self._tables.issues
        return captures.build_captures_from_activity(
            campaigns, issues, sends, content_clicks, self._rules
        )
