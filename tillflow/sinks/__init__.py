"""Output sinks: idempotent tables, topic directories, Kafka and the console."""
