-- comment_archive_job: DuckDB statement over the tables as views.
SELECT regexp_replace(value, '\r$', '') AS value FROM comment_lines;
