"""Run one corpus report on a folder of Parquet tables, and write its result to a new folder."""

import argparse
import inspect

from airskill.llm import queries
from airskill.session import build_session

REPORTS = {
    name: report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getmodule(report) is queries and not name.startswith("_")
}

parser = argparse.ArgumentParser(prog="python -m airskill.llm", description=__doc__)
parser.add_argument("report", choices=REPORTS)
parser.add_argument("data_dir")
parser.add_argument("output")
arguments = parser.parse_args()
REPORTS[arguments.report](build_session(), arguments.data_dir).write.parquet(
    arguments.output
)
