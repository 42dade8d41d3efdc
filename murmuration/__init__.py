"""murmuration: a Spark-native pipeline for streams of JSON social-media posts.

Feed responses are decoded and published to a topic; the topic is consumed
into a time-bucketed wide table (last write wins) and a document store (first
write wins); past ranges can be recovered and stored tables migrated.  Around
those jobs sit batch and streaming analytics over the same records.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
