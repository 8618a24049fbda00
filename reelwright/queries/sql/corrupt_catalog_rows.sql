SELECT * FROM film_catalog WHERE adult IS NULL OR adult NOT IN ('True', 'False')
