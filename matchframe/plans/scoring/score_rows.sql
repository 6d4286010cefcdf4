SELECT row_no, pts AS target, prediction,
       least_pts + prediction * (most_pts - least_pts) AS predicted_points
FROM scored_box
