"""DataFrame operators: cleaning, catalog joins, charts, playlists, patterns, similarity."""
