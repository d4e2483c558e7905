"""Schemas for all source tables. Timestamps are in UTC and stored without a time zone."""

ATTRS_TYPE = "map<string,string>"
FLAG_MAP_TYPE = "map<string,int>"
PROFILE_FIELDS = """
    high_product_rank bigint, relationship_type string, subscription_marketing string,
    be_count bigint, fe_count bigint, total_services bigint, percentile_group string,
    nl_visits bigint, recency_target_group string
"""
AUDIENCE_PLAIN_COLUMNS = """
    sales_campaign_id bigint, uid bigint, can_mail int,
    top_tier_sub int, is_canadian int, staff_email int, fe_former int, nevermail int, bouncer int,
    admin_blocked int, complainer int, privacy_opt_out int, on_special_offers int, snoozed int,
    email_valid int, last_engaged_ts timestamp_ntz,
    member_status string, treatment string, offer string, iid string
"""

SCHEMAS = {
    "sales_campaign": """
        sales_campaign_id bigint, campaign string, campaign_name string, email_name string,
        list_build_start_date date, start_date date, end_date date,
        has_comparison int, comparison_id_1 bigint, comparison_id_2 bigint
    """,
    "mail_issue": "issue_id bigint, issue_name string, subject string, mailing_family string",
    "product_catalog": """
        product_id bigint, product_code string, product_name string, product_type string,
        brand string, discontinued_date date, is_backend int, is_active int, is_subscription int,
        product_level bigint, component_codes array<string>
    """,
    "member_account": """
        uid bigint, customer_id bigint, account_guid string,
        opt_out_iids array<string>, cohorts array<string>,
        emails array<struct<
            email string, account_id string, crm_nevermail string, crm_opt_out string,
            crm_updated_at timestamp_ntz>>,
        scores array<struct<run_ts timestamp_ntz, value double, model_id bigint>>
    """,
    "campaign_audience": f"""
        {AUDIENCE_PLAIN_COLUMNS},
        attrs {ATTRS_TYPE}, suppressions {FLAG_MAP_TYPE}, product_access {FLAG_MAP_TYPE},
        profile struct<{PROFILE_FIELDS}>
    """,
    "email_activity": """
        uid bigint, issue_id bigint, send_date date, send_ts timestamp_ntz,
        opened int, clicked int, click_date date, load_date date
    """,
    "link_click": """
        issue_id bigint, link_id bigint, user_id bigint, customer_id bigint,
        click_date date, click_ts timestamp_ntz,
        url string, source_code string, utm_campaign string, link_alias string, load_date date
    """,
    "web_event": "uid bigint, url string, event_ts timestamp_ntz",
    "member_subscription": """
        subscription_id bigint, uid bigint, product_id bigint, status bigint,
        start_date timestamp_ntz, end_date timestamp_ntz, date_modified timestamp_ntz
    """,
    "ledger_line": """
        transaction_id bigint, txn_type bigint, transaction_name string,
        amount decimal(18,2), amount_before_taxes decimal(18,2),
        invoice_item_id bigint, order_item_id bigint, unit_price decimal(18,2),
        deliver_to_uid bigint, placed_by_uid bigint, order_date timestamp_ntz,
        source_code string, source_description string,
        promotion_offer_id bigint, product_id bigint,
        offer_name string, tags_json string, promotion_name string,
        subscription_id bigint, period_id bigint,
        period_start timestamp_ntz, period_end timestamp_ntz, item_active int
    """,
    "campaign_order": """
        order_id bigint, campaign string, uid bigint, orders bigint, cash decimal(18,2),
        sales_day_num bigint, product_name string, description string, channel string,
        vehicle string, source_code string, source_description string, promo_guid string
    """,
    "sync_log": """
        id bigint, account_id string, iid string, add_or_remove int,
        date_created timestamp_ntz, date_processed timestamp_ntz
    """,
    "opt_out_event": """
        uid bigint, iid string, opt_out_ts timestamp_ntz, channel string, load_date date
    """,
    "trial_member": f"""
        trial_id bigint, uid bigint, start_date date, arm string, experiment string,
        model_score double, profile struct<{PROFILE_FIELDS}>
    """,
    "trial_order": """
        trial_id bigint, uid bigint, orders bigint, cash decimal(18,2), order_ts timestamp_ntz
    """,
}

# Coded values of member_subscription.status, ledger_line.txn_type and sync_log.add_or_remove.
ACTIVE_STATUS = 1
PAYMENT = 2
CREDIT_APPLIED = 3
REFUND = 4
REVERSAL = 8
REMOVE, ADD = 0, 1
