"""Models trained on ratings and on the feed itself."""
