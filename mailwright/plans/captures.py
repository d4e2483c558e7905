"""Jobs around the capture table and the dashboards that compare campaigns.

The reports work out the captures they need from the logs, unless ``published`` names the stored
table ``<output_dir>/captures``, whether it was rebuilt, merged or streamed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.defaults import AS_OF, FIRST_UNMERGED_LOAD, LAST_UPSELL, NURTURE_SERIES
from mailwright.operators.joins import broadcast_dimension
from mailwright.publication import DASHBOARDS, publish_dashboards
from mailwright.reports import captures, comparisons
from mailwright.reports.campaigns import (
    get_campaign_members,
    filter_past_year_campaigns,
)
from mailwright.reports.capture_table import (
    CAPTURES_TABLE,
    CaptureMerger,
    get_capture_table,
)
from mailwright.reports.comparisons import Comparison, PromotedOrders
from mailwright.rules import EmailRules, Relabel
from mailwright.session import side_by_side
from mailwright.sources.scratch import resolve_output_folder
from mailwright.sources.store import Version, Versions, save
from mailwright.sources.tables import DataDir, Tables

_DASHBOARD_SOURCES = (
    "sales_campaign",
    "campaign_audience",
    "mail_issue",
    "email_activity",
    "link_click",
    "campaign_order",
    "ledger_line",
)


def first_click_captures(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    view: str = CAPTURES_TABLE,
    rules: EmailRules = EmailRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Store each member's first list-build click per campaign, and publish it as a SQL view.

    The view is permanent, so other sessions can query it, and it follows later merges.
    """
    tables = Tables(spark, data_dir)
    table = get_capture_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/{CAPTURES_TABLE}"
    )
    table.replace(_captures(tables, tables.campaigns, rules))
    table.publish(view)
    return table.read()


def capture_incremental_merge(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    since: date = FIRST_UNMERGED_LOAD,
    rules: EmailRules = EmailRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the sends and clicks loaded from a date on into the stored capture table.

    Earlier loads that the table has not seen are merged first. Returns the whole table, with
    ``merge_action`` saying what the loads from that date on did to each row.
    """
    folder = resolve_output_folder(spark, output_dir)
    merger = CaptureMerger(Tables(spark, data_dir), folder, rules)
    merger.catch_up(until=since)
    base = save(
        merger.table.read(),
        f"{folder}/base_captures",
        once=f"before the load of {since}",
    )
    merger.catch_up()
    merger.table.publish(CAPTURES_TABLE)
    return captures.with_merge_action(merger.table.read(), base)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    as_of: datetime = AS_OF,
    loaded_before: date | None = None,
    rules: EmailRules = EmailRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge new loads into the capture table, republish its reports, and return control totals.

    The three reports are replaced together, as folders of one version of ``dashboards``, and all
    four tables become permanent SQL views. A refresh up to a cut-off is done once for the same
    source files; without one, each run takes in whatever has arrived.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    merger = CaptureMerger(tables, folder, rules)
    options = {
        capture_summary: {"as_of": as_of},
        capture_comparison_report: {"campaign": campaign},
        order_comparison_report: {"campaign": campaign},
    }

    def stored(version: Version) -> dict[str, DataFrame]:
        names = (report.__name__ for report in options)
        reports = {name: spark.read.parquet(f"{version.path}/{name}") for name in names}
        return {first_click_captures.__name__: merger.table.read(), **reports}

    def write_report(report: Callable[..., DataFrame], version: Version) -> None:
        rows = report(spark, data_dir, published=merger.table.root, **options[report])
        rows.write.parquet(f"{version.path}/{report.__name__}")

    def write(version: Version) -> None:
        merger.catch_up(until=loaded_before)
        with side_by_side(spark) as start:
            for report in options:
                start(write_report, report, version)
        captures.control_totals(stored(version)).write.parquet(
            f"{version.path}/control_totals"
        )

    step = loaded_before and (
        f"{campaign} {as_of} {loaded_before} {rules} {tables.signature(*_DASHBOARD_SOURCES)}"
    )
    version = Versions(spark, f"{folder}/{DASHBOARDS}").commit(write, once=step)
    publish_dashboards(spark, folder)
    return spark.read.parquet(f"{version.path}/control_totals")


def dashboard_refresh_run(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    as_of: datetime = AS_OF,
    first_cutoff: date = FIRST_UNMERGED_LOAD,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the dashboards up to a load cut-off and then in full, with both control totals."""
    options = {
        "campaign": campaign,
        "as_of": as_of,
        "output_dir": resolve_output_folder(spark, output_dir),
    }
    first, second = (
        dashboard_refresh(spark, data_dir, loaded_before=cutoff, **options).select(
            F.lit(number).alias("refresh"), "*"
        )
        for number, cutoff in ((1, first_cutoff), (2, None))
    )
    return first.unionByName(second)


def capture_summary(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    as_of: datetime = AS_OF,
    except_tag: str = NURTURE_SERIES,
    rules: EmailRules = EmailRules(),
    published: str | None = None,
) -> DataFrame:
    """List the captures of the last year's campaigns, with each member's treatment and offer."""
    tables = Tables(spark, data_dir)
    campaigns = filter_past_year_campaigns(tables.campaigns, as_of, except_tag)
    members = get_campaign_members(tables.audiences, campaigns)
    return captures.capture_summary(
        _captures(tables, campaigns, rules, published), members
    )


def capture_comparison_report(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    rules: EmailRules = EmailRules(),
    published: str | None = None,
) -> DataFrame:
    """Give the dashboard each profiled member and capture of a campaign and its two yardsticks."""
    tables = Tables(spark, data_dir)
    comparison = Comparison.of(tables.campaigns, campaign, required=True)
    found = _captures(tables, comparison.rows_of(tables.campaigns), rules, published)
    return comparisons.capture_comparison(comparison, tables.audiences, found)


def order_comparison_report(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    rules: EmailRules = EmailRules(),
    published: str | None = None,
    relabel: Relabel = Relabel(),
) -> DataFrame:
    """Give the dashboard each profiled member and order of a campaign and its two yardsticks."""
    tables = Tables(spark, data_dir)
    comparison = Comparison.of(tables.campaigns, campaign)
    with side_by_side(spark) as start:
        sold = start(PromotedOrders.of, comparison, tables.orders, tables.ledger)
        found = _captures(
            tables, comparison.rows_of(tables.campaigns), rules, published
        )
    return comparisons.order_comparison(
        comparison, tables.audiences, found, sold.result(), relabel
    )


def campaign_pacing(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    rules: EmailRules = EmailRules(),
    published: str | None = None,
) -> DataFrame:
    """Compare a campaign's captures, orders and cash with its yardsticks' at the same age."""
    tables = Tables(spark, data_dir)
    comparison = Comparison.of(tables.campaigns, campaign)
    found = _captures(tables, comparison.rows_of(tables.campaigns), rules, published)
    return comparisons.campaign_pacing(
        comparison, tables.audiences, found, tables.orders
    )


def _captures(
    tables: Tables,
    campaigns: DataFrame,
    rules: EmailRules,
    published: str | None = None,
) -> DataFrame:
    if published is None:
        return captures.first_click_captures(
            campaigns, tables.issues, tables.activity, tables.clicks, rules
        )
    table = get_capture_table(tables.spark, published)
    if table.latest() is None:
        raise FileNotFoundError(f"no captures have been stored at {published}")
    stored = table.read(like=campaigns)
    return stored.join(broadcast_dimension(campaigns), "campaign", "left_semi")
