"""Command-line interface with one subcommand per job. Logs any failure and exits with status 1."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from slotbook.cli.commands import Commands, available_queries
from slotbook.jobs.task_flow import TASKS
from slotbook.schemas import TABLES
from slotbook.scratch import tidy_scratch
from slotbook.session import session_builder
from slotbook.streaming.feed import Feed

log = logging.getLogger(__name__)

# Keys in the settings file's [job] section that can also be passed as command-line options.
_JOB_OPTIONS = {
    "source": "folder of Parquet input tables",
    "band_file": "semicolon file of hour bands",
    "target": "folder of the fact table",
    "run_log": "folder of the run log table",
}
