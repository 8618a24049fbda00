-- uses: movie_editions
SELECT * EXCLUDE (edition, video) FROM movie_editions WHERE edition = 'clean'
