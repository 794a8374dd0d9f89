"""Maintain and analyse a board of active emergency-dispatch calls with PySpark.

An *event* is one incident and a *call* is one agency's record of it. The *board* lists the
active calls with their location, narrative and number of arrived units. A *poll* refreshes it.
"""

from callboard.functions.noise import NOISE_RULES, NoiseRule
from callboard.session import build_session
from callboard.settings import PollSettings
from callboard.sources.tables import Sources, TableFolder

__all__ = [
    "NOISE_RULES",
    "NoiseRule",
    "PollSettings",
    "Sources",
    "TableFolder",
    "build_session",
]
