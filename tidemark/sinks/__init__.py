"""Writers for tables, topic folders, partition-replacing outputs and per-window files."""
