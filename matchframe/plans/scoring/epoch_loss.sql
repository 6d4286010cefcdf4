SELECT *, avg(batch_loss) OVER () AS epoch_loss
FROM (
  SELECT batch, count(*)::INTEGER AS batch_size, avg(pow(prediction - pts, 2)) AS batch_loss
  FROM (SELECT *, (row_number() OVER (ORDER BY row_no) - 1) // 64 AS batch FROM scored_box)
  GROUP BY batch
)
