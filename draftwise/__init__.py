"""Draft and match analytics for five-a-side team games, built on PySpark.

The package turns per-player match exports into one row per game, checks and
encodes them, builds reproducible train/test splits, scores drafts with fixed
or trained champion embeddings, and reports pick, ban and win statistics.

Layout:
  sources    readers and writers for raw rows, lookup tables and saved splits
  functions  Column helpers (keys, losses, hashing, vector maths)
  operators  DataFrame -> DataFrame building blocks
  plans      complete jobs that read tables from a folder and return results
  streaming  Structured Streaming versions of the ladder and standings jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
