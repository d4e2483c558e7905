WITH clicks AS (
    SELECT DISTINCT user_id, issue_id, link_id, click_ts
    FROM link_click
    WHERE user_id IS NOT NULL AND issue_id IS NOT NULL AND click_ts IS NOT NULL
),
bursts AS (
    SELECT user_id, issue_id, click_ts AS opens,
           lead(click_ts, 7) OVER (PARTITION BY user_id, issue_id ORDER BY click_ts) AS closes
    FROM clicks
    QUALIFY closes <= opens + INTERVAL 300 SECOND
),
judged AS (
    SELECT *, NOT EXISTS (
        FROM bursts b
        WHERE b.user_id = k.user_id AND b.issue_id = k.issue_id
          AND k.click_ts BETWEEN opens AND closes
    ) AS kept
    FROM link_click k
),
both_logs AS (SELECT *, false AS filtered FROM judged UNION ALL SELECT *, true FROM judged WHERE kept),
captured AS (
    SELECT DISTINCT ON (k.filtered, s.campaign, s.uid) k.filtered, s.issue_id
    FROM ${sends_of_campaigns} s
    JOIN (SELECT DISTINCT filtered, issue_id, user_id, click_date, link_id FROM both_logs) k
      ON k.issue_id = s.issue_id AND k.user_id = s.uid AND k.click_date = s.click_date
    SEMI JOIN (FROM both_logs WHERE starts_with(lower(link_alias), 'link')) named
      ON named.link_id = k.link_id AND named.filtered = k.filtered
    WHERE s.clicked = 1 AND starts_with(s.issue_name, 'BE-') AND contains(lower(s.issue_name), 'lb')
    ORDER BY s.click_date, s.issue_id
)
SELECT issue_id, count(*) AS click_rows, count(*) FILTER (NOT kept) AS scanner_rows,
       count(DISTINCT user_id) AS clickers,
       count(DISTINCT user_id) FILTER (kept) AS kept_clickers,
       count(DISTINCT customer_id) FILTER (contains(url, 'vote=down')) AS objectors,
       count(DISTINCT customer_id) FILTER (contains(url, 'vote=down') AND kept) AS kept_objectors,
       (SELECT count(*) FROM captured c WHERE c.issue_id = j.issue_id AND NOT filtered) AS captures,
       (SELECT count(*) FROM captured c WHERE c.issue_id = j.issue_id AND filtered) AS kept_captures
FROM judged j
GROUP BY issue_id
