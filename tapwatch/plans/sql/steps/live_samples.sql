SELECT *, capture_id AS grp, window_start AS id, true AS refit FROM $window_features
