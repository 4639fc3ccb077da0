WITH windowed AS $windowed_packets, calendar AS $complete_windows
SELECT * FROM $summarised_windows
