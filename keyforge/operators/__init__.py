"""DataFrame-to-DataFrame transforms over records, keyed tables and offsets."""
