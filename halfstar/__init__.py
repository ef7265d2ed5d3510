"""Rating analytics on Spark: load, profile, split, model and score user-by-movie ratings."""

__version__ = "0.1.0"
