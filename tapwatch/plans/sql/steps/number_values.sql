-- The 33 numbers of each row of `samples`, which `grp` and `id` identify, in long form.
SELECT grp, id, feature, value
FROM (SELECT grp, id, coalesce(COLUMNS('_count|_ratio|_sum|_mean'), 0)::DOUBLE FROM samples)
UNPIVOT (value FOR feature IN (COLUMNS('_count|_ratio|_sum|_mean')))
