-- Every send, click and link name that together qualify as a capture, with their load dates.
SELECT s.campaign, s.campaign_name, s.issue_id, s.issue_name, s.uid,
       s.click_date - s.list_build_start_date + 1 AS days_since_lb_start, s.click_date,
       greatest(s.load_date, k.load_date, named.load_date) AS last_load
FROM ${sends_of_campaigns} s
JOIN (SELECT DISTINCT issue_id, user_id, click_date, link_id, load_date FROM link_click) k
  ON k.issue_id = s.issue_id AND k.user_id = s.uid AND k.click_date = s.click_date
JOIN (
    SELECT DISTINCT link_id, load_date FROM link_click WHERE starts_with(lower(link_alias), 'link')
) named ON named.link_id = k.link_id
WHERE s.clicked = 1 AND starts_with(s.issue_name, 'BE-') AND contains(lower(s.issue_name), 'lb')
