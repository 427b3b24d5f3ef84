"""Trigger and rate limit settings for streaming queries."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a file stream.

    Attributes:
        interval: processing-time trigger interval, such as "10 minutes"; the query runs until
            stopped. If unset, it processes the available files and terminates.
        files_per_batch: maximum files per micro-batch, so a backlog is processed incrementally.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
