-- Weekly spread of served probabilities per channel, and its distance from the channel's first week.
WITH s AS (
  SELECT channel, CAST(date_trunc('week', timezone('UTC', received_at)) AS DATE) AS week_start, CAST(round(churn_probability * 10000) AS BIGINT) AS units, least(units // 1000, 9) AS b
  FROM ({{_event_scores}}) WHERE valid
),
w AS (
  SELECT channel, week_start, count(*) AS scored, sum(units) / (count(*) * 10000) AS mean_probability,
         [count(*) FILTER (b = 0), count(*) FILTER (b = 1), count(*) FILTER (b = 2), count(*) FILTER (b = 3), count(*) FILTER (b = 4),
          count(*) FILTER (b = 5), count(*) FILTER (b = 6), count(*) FILTER (b = 7), count(*) FILTER (b = 8), count(*) FILTER (b = 9)] AS bins
  FROM s GROUP BY ALL
),
f AS (SELECT channel, arg_min(bins, week_start) AS first_bins, arg_min(scored, week_start) AS first_scored FROM w GROUP BY channel)
SELECT channel, week_start, scored, mean_probability, bins,
       list_sum([abs(bins[i] / scored - first_bins[i] / first_scored) FOR i IN range(1, 11)]) / 2 AS shift
FROM w JOIN f USING (channel)
