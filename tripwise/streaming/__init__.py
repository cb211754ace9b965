"""Structured Streaming jobs: incremental export, de-duplication and scoring.

Each stream reads a file source, keeps its progress in a checkpoint folder
and writes to an output folder so that a stopped stream resumes where it
left off with no lost or repeated rows.
"""

from tripwise.streaming.streams import (
    run_to_completion,
    start_dedupe_stream,
    start_export_stream,
    start_monitoring_stream,
    start_scoring_stream,
)

__all__ = [
    "run_to_completion",
    "start_dedupe_stream",
    "start_export_stream",
    "start_monitoring_stream",
    "start_scoring_stream",
]
