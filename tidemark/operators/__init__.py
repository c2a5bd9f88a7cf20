"""DataFrame operators: envelope transforms, capture, serde, changelog state, ordered per-key comparisons, topic audits, statistics."""
