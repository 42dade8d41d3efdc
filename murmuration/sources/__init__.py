"""Readers for the topic, the feed responses and the two stores."""
