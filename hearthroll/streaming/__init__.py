"""Structured Streaming jobs that update results incrementally as inputs arrive.

Exports and referrals can arrive months late and must still be counted, so no job uses a watermark. Each job stores its
checkpoint alongside its output and resumes from it without losing or duplicating rows.
"""
