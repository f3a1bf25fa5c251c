"""Marketing-funnel analytics on Spark.

Turns landed webhook, ad-spend and video-host documents into typed tables,
attributes bookings to paid channels, enriches CRM leads exactly once and
builds the reporting marts, all as DataFrame and Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
