"""Product holdings derived from members' active subscriptions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions.dates import date_lit
from mailwright.functions.logic import first_matching_case, flag
from mailwright.functions.members import attribute
from mailwright.functions.text import equals_ignore_case
from mailwright.operators.attributes import attr_insert
from mailwright.operators.joins import broadcast_dimension
from mailwright.operators.updates import attach
from mailwright.rules import ProductRules
from mailwright.sources.schemas import ACTIVE_STATUS, ATTRS_TYPE

HOLDING_FLAGS = ("single_product", "multi_product", "recent_subscriber")


def filter_active_subscriptions(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.filter(F.col("status") == ACTIVE_STATUS)


def is_sellable(as_of: datetime, rules: ProductRules) -> Column:
    """Return a predicate matching the brand's subscription products still on sale at ``as_of``."""
    discontinued_date = F.col("discontinued_date")
    return (
        equals_ignore_case("product_type", rules.product_type)
        & equals_ignore_case("brand", rules.brand)
        & (F.col("is_subscription") == 1)
        & (discontinued_date.isNull() | (discontinued_date >= date_lit(as_of)))
        & ~F.col("product_code").isin(list(rules.denied_codes))
    )


def sellable_products(
    products: DataFrame, as_of: datetime, rules: ProductRules = ProductRules()
) -> DataFrame:
    """Filter the product catalog to rows matching ``is_sellable``."""
    return products.filter(is_sellable(as_of, rules))


def with_holdings(
    audience: DataFrame,
    subscriptions: DataFrame,
    products: DataFrame,
    as_of: datetime,
    rules: ProductRules = ProductRules(),
) -> DataFrame:
    """Add the holdings columns used by the rules, in a single pass over the subscriptions.

    - ``single_product``: holds exactly one product, an entry product that is not an entry bundle.
    - ``multi_product``: holds multiple entry products. Not the negation of ``single_product``.
    - ``recent_subscriber``, ``new_subscriber``: a subscription started within the last
      ``rules.recent_months`` or ``rules.new_member_days``, respectively.
    - ``top_tier``: the 1-based index in ``rules.tiers`` of the best tier owned, or null.

    Comparing the min and max product id distinguishes one distinct product from several without
    the extra shuffle of a distinct count.
    """
    product_code = F.col("product_code")
    product_id = F.col("product_id")
    is_entry = is_sellable(as_of, rules) & (F.col("is_backend") == 0)
    tier_codes = F.lit([tier.product_code for tier in rules.tiers]).cast(
        "array<string>"
    )
    catalog = products.select(
        product_id,
        F.when(is_entry, product_id).alias("entry_id"),
        (is_entry & ~product_code.isin(list(rules.entry_bundle_codes))).alias(
            "plain_entry"
        ),
        F.nullif(F.array_position(tier_codes, product_code), F.lit(0))
        .cast("int")
        .alias("tier"),
    )
    recent_cutoff = F.add_months(date_lit(as_of), -rules.recent_months)
    new_cutoff = F.date_sub(date_lit(as_of), rules.new_member_days)
    holdings = (
        filter_active_subscriptions(subscriptions)
        .join(broadcast_dimension(catalog), "product_id", "left")
        .groupBy("uid")
        .agg(
            flag((F.min(product_id) == F.max(product_id)) & F.max("plain_entry")).alias(
                "single_product"
            ),
            flag(F.min("entry_id") < F.max("entry_id")).alias("multi_product"),
            flag(F.max("start_date") >= recent_cutoff).alias("recent_subscriber"),
            flag(F.max("start_date") >= new_cutoff).alias("new_subscriber"),
            F.min("tier").alias("top_tier"),
        )
    )
    return attach(audience, holdings, zero=[*HOLDING_FLAGS, "new_subscriber"])


def tag_single_product(audience: DataFrame) -> DataFrame:
    """Insert the ``single_product`` attribute for qualifying members. Requires ``with_holdings``.

    An existing key is never overwritten, even if its value is null. ``outcome`` is 'not_single',
    'inserted', 'present', or 'conflict' if the existing value is not '1'.
    """
    key = "single_product"
    outcome = first_matching_case(
        [
            ("not_single", F.col(key) == 0),
            ("inserted", ~F.map_contains_key("attrs", key)),
            ("present", attribute(key) == "1"),
            ("conflict", F.lit(True)),
        ]
    )
    with_attrs = audience.withColumn(
        "attrs", F.coalesce("attrs", F.create_map().cast(ATTRS_TYPE))
    )
    with_outcome = with_attrs.withColumn("outcome", outcome)
    return attr_insert(with_outcome, {key: 1}, F.col("outcome") == "inserted")


def with_product_count(members: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``products``, the distinct count of products held, including any not in the catalog."""
    counts = (
        filter_active_subscriptions(subscriptions)
        .groupBy("uid")
        .agg(F.count_distinct("product_id").alias("products"))
    )
    return attach(members, counts, zero=["products"])


def product_owners(
    audience: DataFrame,
    subscriptions: DataFrame,
    products: DataFrame,
    product_codes: Sequence[str],
) -> DataFrame:
    """Return distinct (``uid``, ``product_code``) pairs for members holding the given products."""
    selected_products = products.filter(F.col("product_code").isin(list(product_codes)))
    owners = filter_active_subscriptions(subscriptions).join(
        broadcast_dimension(selected_products), "product_id"
    )
    return (
        owners.select("uid", "product_code")
        .distinct()
        .join(audience, "uid", "left_semi")
    )


def multi_product_owners(
    audience: DataFrame,
    subscriptions: DataFrame,
    products: DataFrame,
    product_code: str,
) -> DataFrame:
    """Return owners of the given product who also hold others, with their ``products`` count."""
    owners = product_owners(audience, subscriptions, products, [product_code]).select(
        "uid"
    )
    return with_product_count(owners, subscriptions).filter(F.col("products") > 1)
