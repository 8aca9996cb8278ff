"""Shared SQL fragments (DuckDB dialect) that restate the cleaning rules for tests."""

CLEAN_TABLES_SQL = """
clean_tracks AS (
  SELECT id, disc_number, duration, explicit, audio_feature_id, name, preview_url,
         track_number, TRY_CAST(popularity AS INTEGER) AS popularity, is_playable
  FROM tracks WHERE regexp_full_match(popularity, '[0-9]+')),
clean_albums AS (
  SELECT id, name, album_group, album_type, TRY_CAST(release_date AS BIGINT) AS release_date,
         TRY_CAST(popularity AS INTEGER) AS popularity
  FROM albums
  WHERE regexp_full_match(popularity, '[0-9]+') AND regexp_full_match(release_date, '-?[0-9]+')),
clean_artists AS (
  SELECT name, id, TRY_CAST(popularity AS INTEGER) AS popularity,
         TRY_CAST(followers AS BIGINT) AS followers
  FROM artists
  WHERE regexp_full_match(popularity, '[0-9]+') AND regexp_full_match(followers, '[0-9]+'))
"""


def with_clean(body: str, extra: str = "") -> str:
    """``WITH`` the clean tables (plus ``extra`` CTEs) followed by ``body``."""
    ctes = CLEAN_TABLES_SQL.strip()
    if extra.strip():
        ctes += ",\n" + extra.strip()
    return f"WITH {ctes}\n{body.strip()}"


MONTH_EXPR = "(year(epoch_ms(release_date)) * 100 + month(epoch_ms(release_date)))"
