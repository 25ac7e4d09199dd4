"""Input sources: Parquet tables and Kafka."""
