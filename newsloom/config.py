"""Thresholds and windows of the recommendation and demotion rules.

All batch operators take the run time ``as_of_ms`` explicitly; nothing reads
the wall clock, so a run is reproducible and a rerun is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Corpus window in production, and the shorter window used elsewhere.
LOOKBACK_MS = 18 * DAY_MS
SHORT_LOOKBACK_MS = 8 * HOUR_MS

# Run time the table jobs use when the caller gives none: the end of the
# month the sample store describes (2024-01-31 00:00 UTC).
DEFAULT_AS_OF_MS = 1_706_659_200_000


@dataclass(frozen=True)
class RecommendParams:
    """Rule constants of one recommendation / demotion run."""

    lookback_ms: int = LOOKBACK_MS          # corpus: created_ms > as_of - lookback
    fresh_ms: int = 35 * MINUTE_MS          # anchor: as_of - created_ms <= fresh
    kind: str = "NEWS"                      # only this article type is scored
    reserved_prefix: str = "SP-"            # ids never recommended nor demoted
    band_lo: float = 2.9                    # recommendable scores, inclusive
    band_hi: float = 60.1
    duplicate_above: float = 75.0           # near-duplicate: score strictly above
    blocked_categories: tuple[int, ...] = (38, 78)
    top_k: int = 10                         # candidates examined per anchor
    max_similarity: float = 49.0            # diversity: skip if above vs a kept item
    backdate_ms: int = 7 * DAY_MS           # loser's pubtime = as_of - backdate
    # Largest exploded anchor-side row count (id, flags, tag and tag list: a
    # few hundred bytes a row) that the tag join ships to every task; beyond
    # it the join is a shuffle join with hot tags salted.
    broadcast_max_rows: int = 500_000
    # In the shuffle join, a tag with more rows than this on either side is
    # cut into buckets of about this many.
    rows_per_salt_bucket: int = 200_000
    # The table of such tags is broadcast up to this many rows.
    hot_tags_broadcast: int = 500_000


DEFAULTS = RecommendParams()
