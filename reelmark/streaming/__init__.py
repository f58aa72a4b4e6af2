"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows.

Ratings can arrive years late and must still be counted, so no job sets a watermark.
"""
