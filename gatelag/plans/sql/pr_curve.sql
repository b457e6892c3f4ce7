SELECT model_name, threshold, tp + fp AS flagged, precision, recall FROM curve_points
