SELECT sales_campaign_id,
       coalesce(nullif(concat_ws(',',
           if(grouping(can_mail) = 0, 'can_mail', NULL),
           if(grouping(treatment) = 0, 'treatment', NULL),
           if(grouping(offer) = 0, 'offer', NULL),
           if(grouping(iid) = 0, 'iid', NULL)
       ), ''), 'total') AS grouped_by,
       can_mail, treatment, offer, iid, count(*) AS members
FROM campaign_audience
GROUP BY sales_campaign_id, GROUPING SETS (
    (), (can_mail), (treatment), (can_mail, treatment), (treatment, offer),
    (can_mail, treatment, offer), (can_mail, treatment, iid)
)
