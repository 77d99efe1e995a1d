"""Sales ingestion and table maintenance: loading, corrections and summaries."""
