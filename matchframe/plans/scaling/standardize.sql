SELECT row_no,
       {FEATURES: CASE WHEN min(#) OVER () = max(#) OVER () THEN # - #
                       ELSE (# - avg(#) OVER ()) / stddev_pop(#) OVER () END AS #},
       pts AS target
FROM typed_box
WHERE pts IS NOT NULL
