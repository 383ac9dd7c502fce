"""Model serving as DataFrame operations: request parsing, inference graphs, routing, feedback and outlier detection."""
