WITH daily AS (
  SELECT CAST(timezone('UTC', metric_hour) AS DATE) AS day, video_id,
         sum(coalesce(total_minutes, 0.0)) AS minutes, min(video_name) AS video_name
  FROM hourly_video_metrics
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY minutes DESC, video_id) AS INTEGER) AS rank FROM daily
)
SELECT day, rank, video_id, video_name, minutes FROM ranked WHERE rank <= 10
