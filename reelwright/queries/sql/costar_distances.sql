-- uses: film_credits
WITH RECURSIVE parts AS (SELECT person, imdb_id FROM film_credits WHERE credit_role = 'Starring'),
actors AS (SELECT person, count(*) AS films FROM parts GROUP BY person),
reached(person, distance) USING KEY (person) AS (
    (SELECT person, 0 FROM actors ORDER BY films DESC, person LIMIT 1)
    UNION ALL
    SELECT DISTINCT other.person, distance + 1
    FROM reached JOIN parts own USING (person) JOIN parts other USING (imdb_id)
    WHERE other.person NOT IN (SELECT person FROM recurring.reached)
)
SELECT person, films, distance FROM actors LEFT JOIN reached USING (person)
