"""Structured Streaming jobs. None uses a watermark, because late-arriving reports must never be dropped."""
