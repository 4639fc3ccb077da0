-- The rows of `samples` with their prediction columns.
WITH vectors AS $scaled_inputs
SELECT * FROM samples JOIN $judged_vectors USING (grp, id)
