"""Event sources: stored tables, the raw topic, a Kafka broker and JSON Lines folders."""
