"""vidpulse: a Spark job that tracks video channels day by day.

From landed API responses (channel details, recent-video searches and video
statistics) it builds typed staging tables, keeps a video statistics table and a
daily subscriber log current through repeatable incremental loads, and ranks
channels each day by views, likes, comments and subscribers.
"""

__version__ = "0.1.0"
