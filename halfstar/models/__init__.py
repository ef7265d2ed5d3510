"""Rating prediction models, with utilities for tuning, evaluation and inference."""
