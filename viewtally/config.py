"""Site settings shared by the ingest job, the folds and the reports.

One frozen object replaces the option table and filter hooks of a tracking
plugin: every rule that a site administrator can change is a field here, and
every operator takes the object (or the fields it needs) as an argument.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Throttle:
    """Per-address request throttle (tier 1) and ban (tier 2)."""

    enabled: bool = True
    limit: int = 50            # tier-1 requests before a block starts
    window_s: float = 3600.0   # idle gap after which the tier-1 count resets
    block_s: float = 3600.0    # length of a tier-1 block
    ban_limit: int = 1000      # tier-2 requests before a ban starts
    ban_window_s: float = 3600.0
    ban_s: float = 7200.0


@dataclass(frozen=True)
class Site:
    """Everything the jobs need to know about the tracked site."""

    host: str = "www.site.example"
    salt: str = "synthetic-salt-41"
    # CDN peers whose client-address and country headers are trusted.
    trusted_proxies: tuple[str, ...] = ("198.51.100.0/24",)
    # URL prefix the missing-page log stores in front of the requested path.
    home_url: str = "https://www.site.example"
    tracked_types: tuple[str, ...] = ("post", "page")
    max_body_bytes: int = 4096
    token_check: bool = True
    paused: bool = False
    geo_mode: str = "auto"     # auto, cdn, database or disabled
    dedup_window_s: float = 86400.0
    header_fallback: bool = True
    throttle: Throttle = field(default_factory=Throttle)
    read_limit: int = 120
    read_window_s: float = 60.0
    # Keys with more rows than this are folded in idle-gap segments by many tasks.
    hot_key_rows: int = 2_000_000


DEFAULT_SITE = Site()

# Lengths at which the tracker cuts stored strings.
REFERRER_MAX = 2048
STORED_REFERRER_MAX = 512
SESSION_ID_MAX = 64
NOT_FOUND_MAX = 512
