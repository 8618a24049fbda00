"""File system and database table sinks with atomic writes."""
