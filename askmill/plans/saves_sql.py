"""DuckDB reference queries for the save and create jobs in ``saves``."""

_VERSIONS_CTE = """
calls AS (SELECT DISTINCT *, fname IS NOT NULL AND lname IS NOT NULL AS complete FROM user_saves),
inserts AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id,
           fname, lname
    FROM calls c WHERE c.id IS NULL AND complete
),
matched AS (
    SELECT * FROM calls c
    WHERE id IN (SELECT id FROM users)
       OR EXISTS (SELECT 1 FROM inserts i WHERE i.id = c.id AND i.seq < c.seq)
),
versions AS (
    SELECT seq, id, fname, lname FROM matched WHERE complete
    UNION ALL SELECT * FROM inserts
    UNION ALL SELECT NULL, * FROM users
)"""

USER_SAVE = f"""
WITH {_VERSIONS_CTE}
SELECT id, fname, lname, seq AS last_seq FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1
"""

USER_SAVE_OUTCOMES = f"""
WITH {_VERSIONS_CTE},
history AS (
    SELECT seq, id, lag(fname) OVER earlier AS old_fname, lag(lname) OVER earlier AS old_lname
    FROM versions WINDOW earlier AS (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT seq,
       CASE WHEN c.id IS NOT NULL AND seq NOT IN (SELECT seq FROM matched) THEN 'no_match'
            WHEN NOT complete THEN 'rejected'
            WHEN c.id IS NULL THEN 'inserted' ELSE 'updated' END AS status,
       coalesce(h.id, c.id) AS id, old_fname, old_lname
FROM calls c LEFT JOIN history h USING (seq)
"""

USER_SAVE_INSERT = f"WITH {_VERSIONS_CTE} SELECT * FROM inserts"

USER_SAVE_UPDATE = f"""
SELECT id, u.fname AS old_fname, u.lname AS old_lname, s.fname, s.lname
FROM users u JOIN ({USER_SAVE}) s USING (id) WHERE (u.fname, u.lname) <> (s.fname, s.lname)
"""

DEPARTMENT_CREATE = """
WITH calls AS (
    SELECT DISTINCT seq, name,
           CASE WHEN id IS NOT NULL THEN 'already_saved' WHEN name IS NULL THEN 'missing_value'
                ELSE 'inserted' END AS status
    FROM school_creates WHERE target = 'departments'
)
SELECT seq, status,
       CASE WHEN status = 'inserted' THEN (SELECT coalesce(max(id), 0) FROM departments)
            + row_number() OVER (PARTITION BY status ORDER BY seq) END AS new_id,
       name
FROM calls
"""

PROFESSOR_CREATE = """
WITH calls AS (
    SELECT DISTINCT seq, first_name, last_name, department_id,
           CASE WHEN id IS NOT NULL THEN 'already_saved'
                WHEN first_name IS NULL OR last_name IS NULL OR department_id IS NULL
                THEN 'missing_value' ELSE 'inserted' END AS status
    FROM school_creates WHERE target = 'professors'
)
SELECT seq, status,
       CASE WHEN status = 'inserted' THEN (SELECT coalesce(max(id), 0) FROM professors)
            + row_number() OVER (PARTITION BY status ORDER BY seq) END AS new_id,
       first_name, last_name, department_id,
       EXISTS (SELECT 1 FROM departments WHERE id = department_id) AS department_exists
FROM calls
"""
