"""Explicit schemas for the raw sources. Nothing is inferred, so a malformed file cannot change a column type."""

# Catalog export columns. All are read as strings and cast only after validation.
CATALOG_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

# Maps each header field of a rating export to its column name and type in the rating log.
RATING_FIELDS = {
    "userId": ("user_id", "bigint"),
    "movieId": ("movie_id", "bigint"),
    "rating": ("rating", "double"),
    "timestamp": ("rated_epoch", "bigint"),
}
RATING_COLUMNS = tuple(column for column, _ in RATING_FIELDS.values())

CATALOG_EXPORT_SCHEMA = ", ".join(f"{column} string" for column in CATALOG_COLUMNS)
RATING_EXPORT_SCHEMA = ", ".join(
    f"{field} {dtype}" for field, (_, dtype) in RATING_FIELDS.items()
)
RATING_LOG_SCHEMA = ", ".join(
    f"{column} {dtype}" for column, dtype in RATING_FIELDS.values()
)

TABLES = {
    "infoboxes": "pos bigint, infobox string",
    "film_catalog": f"pos bigint, {CATALOG_EXPORT_SCHEMA}",
    "ratings": f"{RATING_LOG_SCHEMA}, delivered_on date",
    "catalog_updates": f"update_id bigint, exported_at timestamp_ntz, {CATALOG_EXPORT_SCHEMA}",
    "infobox_files": "file_id bigint, file_text string",
    "catalog_files": "file_id bigint, file_text string",
    "rating_lines": "file_id bigint, line_no bigint, line_text string",
}
