"""Structured Streaming jobs that incrementally update stored tables as files land.

Filings and ledger rows can arrive months late and must still be included, so no job uses a
watermark. State is instead bounded by the number of products and days, or to two days per fund.
"""
