SELECT row_no, [{FEATURES: #::FLOAT}] AS features, pts::FLOAT AS target FROM normalized_box
