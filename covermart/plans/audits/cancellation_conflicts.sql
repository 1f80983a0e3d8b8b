-- Numbers with several cancel dates.
SELECT cpz, count(DISTINCT feed) AS feeds, count(DISTINCT dt_canceled) AS dates,
       min(dt_canceled) AS earliest, max(dt_canceled) AS latest, arg_min(src_name, feed) AS winning_feed,
       count(DISTINCT dt_canceled) FILTER (feed = best_feed) AS winning_dates
FROM (SELECT *, min(feed) OVER (PARTITION BY cpz) AS best_feed FROM dated_cancellations
      WHERE cpz IS NOT NULL AND dt_canceled IS NOT NULL AND feed IS NOT NULL)
GROUP BY cpz
HAVING dates > 1
