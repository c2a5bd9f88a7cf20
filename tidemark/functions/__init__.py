"""Per-record building blocks that run inside Spark tasks: the Avro codec, record-wise and column-wise."""
