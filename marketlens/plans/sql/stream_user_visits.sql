-- Visits of each user: events that follow each other within 30 minutes.
WITH ordered AS (
    SELECT DISTINCT user_id, ts::TIMESTAMP AS ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true)::INT AS opens FROM ordered
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
