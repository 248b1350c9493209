"""Shared job parameters and their defaults."""

from dataclasses import dataclass
from datetime import date

ALL_ACCESS = "all-access"
ALL_AGENTS = "all-agents"

HOME_PROJECT = "simple.pedia"
LARGE_PROJECT = "en.pedia"
DUMP_DAY = date(2024, 12, 1)
ROOT_CATEGORY = "Category:Everything"

UNCATEGORIZED = "uncategorized"

# Default candidate labels for classifying titles by topic.
DEFAULT_LABELS = (
    "technology",
    "science",
    "history",
    "art",
    "sports",
    "politics",
    "education",
    "medicine",
    "business",
    "culture",
    "literature",
    "health",
    "finance",
    "law",
    "music",
    "engineering",
    "mathematics",
    "environment",
    "philosophy",
    "economics",
    "media",
    "psychology",
    "geography",
    "agriculture",
    "space",
    "sociology",
)


@dataclass(frozen=True)
class ViewScope:
    """Pageview filter criteria. ``start`` and ``end`` are inclusive; ``None`` means unbounded."""

    project: str = HOME_PROJECT
    access: str = ALL_ACCESS
    agent: str = ALL_AGENTS
    start: date | None = None
    end: date | None = None


@dataclass(frozen=True)
class TopListKey:
    """Key identifying a daily top-article list."""

    project: str = LARGE_PROJECT
    access: str = ALL_ACCESS
    day: date = DUMP_DAY


@dataclass(frozen=True)
class Endpoints:
    """Base URLs of the wiki's metrics service and query API."""

    metrics: str = "https://metrics.example"
    api: str = "https://en.pedia.example/w/api.php"


# Reporting period for per-title views: the month starting on the dump date.
REPORT_SCOPE = ViewScope(start=DUMP_DAY, end=date(2024, 12, 31))

# Human traffic only, excluding crawlers and scripts.
READER_SCOPE = ViewScope(agent="user")
