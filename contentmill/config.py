"""Options of the migration jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column

# Legacy post_status values that change on migration; other values pass through unchanged.
REFERENCE_STATUS_MAP = {"publish": "public", "pending": "public", "auto-draft": "draft"}

# Uploads folder prefix stripped from legacy absolute thumbnail URLs.
DEFAULT_UPLOADS_BASE_URL = "http://media.example.org/wp-content/uploads/"

# Comparison rule of the target database for e-mail addresses: case, accents and trailing
# spaces are ignored.
EMAIL_COLLATION = "UNICODE_CI_AI_RTRIM"


@dataclass(frozen=True)
class MigrationConfig:
    """Parameters of a migration run.

    ``secret`` maps the users frame (columns name, created_at, ...) to the per-row text that
    is hashed into the password; ``None`` means the legacy recipe
    ``name + '_' + created_at`` (see ``functions.credentials.legacy_secret``).
    ``on_error`` is ``"fail"`` (a corrupt payload fails the job) or ``"reject"`` (the row goes
    to a reject table). ``on_many`` is ``"expand"`` (one event row per type and venue pair) or
    ``"first"`` (one row per listing with its lowest keys).
    """

    uploads_base_url: str = DEFAULT_UPLOADS_BASE_URL
    tz: str = "UTC"
    default_key: int = 1
    status_map: dict[str, str] = field(default_factory=lambda: dict(REFERENCE_STATUS_MAP))
    secret: Callable[..., Column] | None = None
    cost: int = 10
    on_error: str = "fail"
    on_many: str = "expand"
    keep_posts_without_thumbnail: bool = False
    remap_parent: bool = False
    allow_violations: bool = False
    email_collation: str = EMAIL_COLLATION

    def __post_init__(self):
        if self.on_error not in ("fail", "reject"):
            raise ValueError("on_error must be 'fail' or 'reject'")
        if self.on_many not in ("expand", "first"):
            raise ValueError("on_many must be 'expand' or 'first'")
        if not 4 <= self.cost <= 31:
            raise ValueError("bcrypt cost must be between 4 and 31")
