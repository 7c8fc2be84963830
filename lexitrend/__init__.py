"""lexitrend: word association and weekly event trends as Spark DataFrame jobs.

Two families of jobs share one package:

* word association over a corpus of text lines: tokens, same-line
  co-occurrence, bigram and skip-gram counts, each word's top neighbours;
* weekly trends over raw news-event export lines: parsing with a reject
  quarantine, key extractors (places, watchlist actors, actor classes,
  countries, event codes), 7-day event-time totals, per-week top-k, share
  thresholds, written reports, incremental merges and Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
