"""feedscope: social-media feed analytics on Apache Spark.

Leaderboards of hashtags, links and liked posts, negative-language
detection against a lexicon, and follow-graph recommendations, written as
DataFrame transformations that run the same way on batch tables and on
Structured Streaming sources.
"""

__version__ = "0.1.0"
