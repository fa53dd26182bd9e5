"""DataFrame-to-DataFrame operators: envelopes, mapping, JSON-LD and graph operations."""
