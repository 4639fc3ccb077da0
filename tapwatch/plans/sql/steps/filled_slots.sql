-- Ten rows for each row of `samples`: one per slot, with the indicator it sets.
SELECT samples.*, place,
    IF(place <= 5, 'protocol_' || place, 'i_protocol_' || (place - 5)) AS slot,
    coalesce(IF(place <= 5, top_5_protocols[place], top_5_internal_protocols[place - 5]), '') AS protocol,
    replace(slot || '_' || protocol, '''', '') AS indicator
FROM samples, range(1, 11) AS places (place)
