WITH samples AS $window_features
SELECT capture_id, window_start, slot, protocol, indicator FROM $filled_slots
