SELECT * FROM attack_runs WHERE label != '' AND started_at < ended_at
