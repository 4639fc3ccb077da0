WITH packets AS $ingest_dissected_frames
SELECT * FROM $detect_threats
