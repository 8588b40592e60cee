"""Run one corpus report over a data folder and write it as Parquet."""

import argparse

from touchline.llm.queries import REPORTS
from touchline.session import build_session

parser = argparse.ArgumentParser(
    prog="touchline.llm",
    description=__doc__,
    epilog="\n".join(f"{name:23}{report.__doc__}" for name, report in REPORTS.items()),
    formatter_class=argparse.RawDescriptionHelpFormatter,
)
parser.add_argument(
    "report", choices=REPORTS, metavar="REPORT", help="one of the names below"
)
parser.add_argument("data", metavar="DATA", help="folder with the stored tables")
parser.add_argument("output", metavar="OUTPUT", help="new folder for the report")
options = parser.parse_args()
REPORTS[options.report](build_session(), options.data).write.parquet(options.output)
