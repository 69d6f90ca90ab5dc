"""Column expressions: pure, JVM-side and codegen-friendly building blocks."""

from vidpulse.functions.scalars import (
    duration_seconds,
    engagement_ratio,
    extraction_cutoff_text,
    is_short,
    iso_instant,
    mean_rank,
    publish_day,
    whole_number,
    window_start,
)

__all__ = [
    "duration_seconds",
    "engagement_ratio",
    "extraction_cutoff_text",
    "is_short",
    "iso_instant",
    "mean_rank",
    "publish_day",
    "whole_number",
    "window_start",
]
