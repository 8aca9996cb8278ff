"""Operations of a training-data pipeline: deduplication, quality, mixing, tokens, search."""
