"""Text preprocessing for language model training: counting, scoring, filtering, deduplication and mixing."""
