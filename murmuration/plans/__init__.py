"""Batch queries over the topic, the feed and the stores."""
