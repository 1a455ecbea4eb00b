"""clickpulse: event-time clickstream analytics on Spark DataFrames.

Hot items and URLs over sliding windows, hourly page views, exact, bitmap and sketch
visitor counts, marketing activity per channel, and data-quality reports over shop
behaviour files, web access logs and app-marketing events, in batch and streaming.
"""

__version__ = "0.1.0"
