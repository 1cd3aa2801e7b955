"""DataFrame-to-DataFrame operators: parse, conform, filter, aggregate."""
