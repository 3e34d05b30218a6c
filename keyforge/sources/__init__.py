"""Readers: broker record streams (Kafka or archived files), landed files, JDBC."""
