SELECT uid, if(group_opted_out, 0, can_mail) AS can_mail,
       if(group_opted_out AND suppressions IS NOT NULL, 1, suppressions['linked_opt_out'])
           AS linked_opt_out
FROM ${audience_rows}
LEFT JOIN ${linked_member_groups} USING (uid)
WHERE campaign = 'NurtureJun25'
