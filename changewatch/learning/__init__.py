"""Models trained on the feed to replace the fixed threshold and single-token alerts."""
