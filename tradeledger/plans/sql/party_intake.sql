-- One row per (party_type, name) with e-mail check and duplicate flag; a duplicated
-- name reports the values of its smallest row.
WITH p AS (SELECT DISTINCT * FROM party),
r AS (SELECT *, count(*) OVER (PARTITION BY party_type, name) AS n,
             row_number() OVER (PARTITION BY party_type, name
                                ORDER BY country NULLS FIRST, contact_person NULLS FIRST, email NULLS FIRST,
                                         phone NULLS FIRST, modified NULLS FIRST) AS rn
      FROM p)
SELECT name, party_type, country,
       CASE WHEN email IS NULL THEN NULL ELSE regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+') END AS email_ok,
       n > 1 AS duplicate
FROM r WHERE rn = 1
