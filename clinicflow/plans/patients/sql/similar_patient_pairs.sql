-- One edit apart: the common prefix and suffix together leave at most one character of the longer.
WITH people AS MATERIALIZED (
    SELECT id, age, lower(trim(name, ' ')) AS n FROM @patient_objects WHERE n <> ''
)
SELECT a.id AS id_a, b.id AS id_b, (a.n <> b.n)::INT AS edits
FROM people a JOIN people b ON a.age = b.age AND a.id < b.id
WHERE abs(length(a.n) - length(b.n)) <= 1 AND levenshtein(a.n, b.n) <= 4
  AND list_bool_or([left(a.n, i) = left(b.n, i)
                    AND right(a.n, greatest(length(a.n), length(b.n)) - i - 1)
                      = right(b.n, greatest(length(a.n), length(b.n)) - i - 1)
                    FOR i IN range(greatest(length(a.n), length(b.n)))])
