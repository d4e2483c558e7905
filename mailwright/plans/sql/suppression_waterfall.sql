SELECT coalesce(
           list_filter([
               if(top_tier_sub = 1, 'top_tier_sub', NULL),
               if(email_valid = 0, 'invalid_email', NULL),
               if(is_canadian = 1, 'is_canadian', NULL),
               if(staff_email = 1, 'staff_email', NULL),
               if(fe_former = 1, 'fe_former', NULL),
               if(nevermail = 1, 'nevermail', NULL),
               if(bouncer = 1, 'bouncer', NULL),
               if(admin_blocked = 1, 'admin_blocked', NULL),
               if(complainer = 1, 'complainer', NULL),
               if(privacy_opt_out = 1, 'privacy_opt_out', NULL),
               if(last_engaged_ts >= TIMESTAMP '2024-06-16', NULL, 'inactive'),
               if(on_special_offers = 1, 'on_special_offers', NULL),
               if(snoozed = 1, 'snoozed', NULL)
           ], lambda name: name IS NOT NULL)[1],
           list_filter(
               ['dormant_domain', 'forum_regular', 'advisory_client', 'bundle_test', 'owns_addon'],
               lambda name: suppressions[name] = 1
           )[1],
           to_json(map_from_entries(list_sort(map_entries(suppressions))))::VARCHAR
       ) AS reason,
       count(DISTINCT uid) AS members
FROM ${audience_rows}
WHERE campaign = 'NurtureMay25' AND can_mail = 0
GROUP BY ALL
