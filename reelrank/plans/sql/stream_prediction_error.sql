SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on,
    count(score) AS scored, count(*) - count(score) AS cold,
    sqrt(avg((score - rating) ** 2)) AS rmse, avg(abs(score - rating)) AS mae
FROM (SELECT DISTINCT * FROM valid_feed) LEFT JOIN scores USING (user_id, movie_id)
GROUP BY received_on
