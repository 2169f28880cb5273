"""Where messages and tables come from: Kafka, topic archives in Parquet, and tables."""
