"""Writers: idempotent table folders, the Kafka sink, external key-value stores."""
