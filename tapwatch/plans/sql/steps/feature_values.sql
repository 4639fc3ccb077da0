-- The numbers and the set indicators of each row of `samples`.
SELECT *, true AS is_number FROM $number_values
UNION ALL
SELECT grp, id, indicator, 1, false FROM $filled_slots
