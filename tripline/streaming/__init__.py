"""Structured Streaming jobs: topic -> bronze -> silver, and silver back out as messages."""

from tripline.streaming.pipeline import (
    run_bronze, run_silver, run_until_done, start_bronze, start_replay, start_silver,
)

__all__ = ["run_bronze", "run_silver", "run_until_done", "start_bronze", "start_replay", "start_silver"]
