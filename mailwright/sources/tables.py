"""Readers for the source tables in a data directory, each using its declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailwright.operators.joins import broadcast_dimension
from mailwright.sources import files
from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.changes import MUTABLE_TABLES, apply_changes
from mailwright.sources.scans import scan_campaign
from mailwright.sources.schemas import SCHEMAS
from mailwright.sources.screened import VALIDATED_TABLES, ValidatedLog

# The source table directory, optionally followed by the output directories of upstream jobs.
DataDir = str | Sequence[str]


class Tables:
    """Reads ``<folder>/<table>.parquet``, which may be a single file or a directory of files.

    Output directories listed after the source directory are applied as overlays in order, so a job
    sees the audiences, scores and log rows written by upstream jobs.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir) -> None:
        self.spark = spark
        self.root, *self.outputs = (
            data_dir if isinstance(data_dir, list | tuple) else [data_dir]
        )
        self._found: dict[str, Row] = {}

    def read(self, table: str, without: str | None = None) -> DataFrame:
        """Read a table, applying the changes from every output directory except ``without``."""
        output_dirs = [
            output_dir
            for output_dir in self.outputs
            if without is None
            or not files.is_same_path(self.spark, output_dir, without)
        ]
        df = self._scan(table, self._location(table, output_dirs))
        for output_dir in output_dirs:
            df = apply_changes(table, df, output_dir)
        return df

    def location(self, table: str) -> str | None:
        """Return the path holding exactly the table's rows, or None if they may span several."""
        may_have_overlays = self.outputs and table in MUTABLE_TABLES
        return None if may_have_overlays else self._location(table, self.outputs)

    def signature(self, *tables: str) -> str:
        """Return a digest that changes when a file in any of these tables is added or replaced."""
        input_files = (
            path for table in tables for path in self.read(table).inputFiles()
        )
        return files.signature(self.spark, input_files)

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read the table's source files as a stream, oldest first."""
        path = f"{self.root}/{table}.parquet"
        if files.is_file(self.spark, path):
            # A streaming source path must be a directory, but a glob can match a single file.
            path = f"{self.root}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    @property
    def campaigns(self) -> DataFrame:
        return self.read("sales_campaign")

    @property
    def issues(self) -> DataFrame:
        return self.read("mail_issue")

    @property
    def products(self) -> DataFrame:
        return self.read("product_catalog")

    @property
    def accounts(self) -> DataFrame:
        return self.read("member_account")

    @property
    def audiences(self) -> DataFrame:
        return self.read("campaign_audience")

    @property
    def activity(self) -> DataFrame:
        return self.read("email_activity")

    @property
    def clicks(self) -> DataFrame:
        return self.read("link_click")

    @property
    def page_views(self) -> DataFrame:
        return self.read("web_event")

    @property
    def subscriptions(self) -> DataFrame:
        return self.read("member_subscription")

    @property
    def ledger(self) -> DataFrame:
        return self.read("ledger_line")

    @property
    def orders(self) -> DataFrame:
        return self.read("campaign_order")

    @property
    def sync_log(self) -> DataFrame:
        return self.read("sync_log")

    @property
    def opt_outs(self) -> DataFrame:
        return self.read("opt_out_event")

    @property
    def trial_members(self) -> DataFrame:
        return self.read("trial_member")

    @property
    def trial_orders(self) -> DataFrame:
        return self.read("trial_order")

    def campaigns_coded(self, *codes: str) -> DataFrame:
        return self.campaigns.filter(F.col("campaign").isin(list(codes)))

    def campaign(self, code: str) -> Row:
        """Look up a campaign by code. An unknown code returns an all-null row that matches nothing.

        Collecting the row first turns its id and dates into literals, which are pushed down to
        large table scans as partition and row-group filters.
        """
        if code not in self._found:
            campaigns = self.campaigns_coded(code)
            matches = campaigns.take(2)
            if len(matches) > 1:
                raise ValueError(f"more than one campaign has the code {code!r}")
            self._found[code] = (
                matches[0] if matches else Row(**dict.fromkeys(campaigns.columns))
            )
        return self._found[code]

    def audience(self, code: str, *extra_output_dirs: str) -> DataFrame:
        """Read a campaign's audience, preferring the last output directory that modified it."""
        campaign_id = self.campaign(code).sales_campaign_id
        for output_dir in reversed([*self.outputs, *extra_output_dirs]):
            audience_table = AudienceTable(self.spark, output_dir)
            if campaign_id in audience_table.changed():
                return audience_table.read_campaign(campaign_id)
        return scan_campaign(self.audiences, campaign_id)

    def audiences_coded(self, *codes: str) -> DataFrame:
        """Return the audiences for a few campaign codes, joined with their campaign columns."""
        campaign_ids = [self.campaign(code).sales_campaign_id for code in codes]
        audiences = self.audiences.filter(F.col("sales_campaign_id").isin(campaign_ids))
        return audiences.join(broadcast_dimension(self.campaigns), "sales_campaign_id")

    def _location(self, table: str, output_dirs: Sequence[str]) -> str:
        path = f"{self.root}/{table}.parquet"
        for output_dir in output_dirs if table in VALIDATED_TABLES else ():
            validated_log = ValidatedLog(self.spark, output_dir, table)
            path = validated_log.accepted_folder(self._scan(table, path)) or path
        return path

    def _scan(self, table: str, path: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[table]).parquet(path)
        # A validated log has partition columns that are not part of the table schema.
        return (
            df.select(*StructType.fromDDL(SCHEMAS[table]).names) if self.outputs else df
        )
