"""cadence: music-library tempo analytics on Spark.

The package turns landed music-service API pages into a keyed library,
folds like/dislike feedback into net scores, and answers tempo requests
for all listeners at once: which tracks reachable through a listener's
saved, ranked, followed and playlist content fit a target tempo window,
are in 4/4 and are not disliked.

Layout:
  sources/    declared schemas, table readers, landed-page decoding
  functions/  column-level helpers (text parsing, formatting, tempo bins)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs over a data folder, with their writes
  streaming/  Structured Streaming forms of the feedback, request and page jobs
"""

__version__ = "0.1.0"
