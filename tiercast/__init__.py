"""tiercast: tiered hotel-cluster recommendation analytics on Spark DataFrames.

History of searches and bookings goes in; per request, five ranked hotel clusters come out,
learned from recency- and booking-weighted counts under keys from a user's exact place and
distance down to global popularity. Around the cascade sit evaluation (MAP@5 and friends),
proximity lookups, exploratory aggregates, feature expressions, ingestion of raw exports,
streaming counts and Spark ML models.
"""

__all__ = ["session"]
