"""Scheduled jobs that run against a lake. Each is safe to rerun after an interruption."""
