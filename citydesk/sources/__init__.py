"""Input tables, raw API payloads and job output storage."""
