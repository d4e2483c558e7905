SELECT m.* EXCLUDE (days_since_lb_start) REPLACE (
           if(campaign_type = 'Main' AND contains(treatment, 'former') AND level = '4',
              'tier_4_relabeled', treatment) AS treatment
       ),
       o.uid AS order_uid, o.sales_day_num, o.orders, o.cash, o.product_name, o.description,
       o.channel, o.vehicle, o.source_code, o.source_description, o.promo_guid,
       l.promotion_offer_id, l.offer_name, l.tags_json, l.unit_price
FROM ${comparison_members} m
LEFT JOIN campaign_order o
       ON o.campaign = m.reference_campaign AND o.uid = m.audience_uid
      AND contains(lower(o.description), 'window&')
LEFT JOIN (
    SELECT DISTINCT order_item_id, promotion_offer_id, offer_name, tags_json, unit_price
    FROM ledger_line
) l ON l.order_item_id = o.order_id
