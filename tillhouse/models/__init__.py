"""Models trained on a single cleaned snapshot, each with an evaluation method."""
