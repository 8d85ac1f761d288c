"""Streaming jobs that consume the message feed.

Their results do not depend on micro-batch boundaries or on the order in which the feed is read. That rules out
watermarks, which drop late data. State is therefore kept in one of two places: in Spark's state store, where a
message updates only a few keys, or in tables partitioned by hour, from which a batch reads only the partitions
near its own messages.
"""
