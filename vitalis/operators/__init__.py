"""DataFrame-to-DataFrame operators: gates, dedup, PHI masking, marts, skew handling."""
