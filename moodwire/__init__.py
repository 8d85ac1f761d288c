"""Keyword, topic and sentiment analytics for tweets, on PySpark."""

from moodwire.operators.flags import FlagRules
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.report import annotate, build_report
from moodwire.operators.watch_lists import WatchLists
from moodwire.session import build_session
from moodwire.sources.folder import DataFolder
from moodwire.workspace import scratch_scope

__all__ = [
    "DataFolder",
    "FlagRules",
    "Lexicon",
    "WatchLists",
    "annotate",
    "build_report",
    "build_session",
    "scratch_scope",
]
