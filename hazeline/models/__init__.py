"""Models trained on the data lake: forecasts, corrections, fault detection and pollution patterns.

Training saves a model to a path and scoring loads it from there, so the two can run as separate jobs.
"""
