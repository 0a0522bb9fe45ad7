"""Data sources: databases, extracts, document dumps and fetched files."""
