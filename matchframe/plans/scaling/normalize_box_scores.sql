SELECT row_no, source, {BOX: #} FROM normalized_box
