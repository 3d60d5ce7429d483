"""Models trained on pings, each with its own train/test split."""
