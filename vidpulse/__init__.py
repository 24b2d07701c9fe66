"""vidpulse: video-player event ingestion and hourly audience/quality metrics on Spark.

The package turns landed gateway requests and topic records into an event log and a
dead-letter log, and derives session timelines and an hourly per-video mart from the
event log. Every transform is a DataFrame -> DataFrame function built from Spark column
expressions, so the same code runs in batch jobs and inside Structured Streaming.
"""

__version__ = "0.1.0"
