"""The ``callboard`` CLI, with one subcommand per job for use from a scheduler or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from callboard.cli.options import OPTIONS, add_setting_options, settings_from_args
from callboard.cli.values import key_value
from callboard.run_log import logger
from callboard.session import build_session
