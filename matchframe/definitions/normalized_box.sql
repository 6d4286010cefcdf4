-- Box scores, zero-filled and min-max scaled within their export.
SELECT * REPLACE ({SCALED: coalesce(
           (# - min(#) OVER export) / nullif(max(#) OVER export - min(#) OVER export, 0), 0) AS #}),
       min(pts) OVER export AS least_pts,
       max(pts) OVER export AS most_pts
FROM (SELECT * REPLACE ({SCALED: coalesce(#, 0) AS #}) FROM typed_box)
WINDOW export AS (PARTITION BY source)
