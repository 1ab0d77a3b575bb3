WITH gaps AS (
    SELECT *,
        epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (
            PARTITION BY user_ref ORDER BY requested_at) > 600000000 AS after_gap
    FROM (SELECT DISTINCT * FROM refresh_requests WHERE user_ref IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_ref ORDER BY requested_at) burst
    FROM gaps
)
SELECT user_ref, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS requests
FROM numbered
GROUP BY user_ref, burst
