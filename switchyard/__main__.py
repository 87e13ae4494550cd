"""Run one batch job over landed tables and show its result, or have a writing job write to ``--out``.

    python -m switchyard word_count /data/landed --rows 50
    python -m switchyard status_board /data/landed --master local[8]
    python -m switchyard split_risk_events /data/landed --out /data/checked/risk
"""

from __future__ import annotations

import argparse
import importlib

from switchyard.plans import writes
from switchyard.session import build_session

DOMAINS = ("risk", "stations", "network", "trains", "entries", "ridership", "weather", "quality", "board", "text")


def find_job(name: str):
    for domain in DOMAINS:
        module = importlib.import_module(f"switchyard.plans.{domain}.queries")
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise SystemExit(f"no job named {name!r}")


def find_writer(name: str):
    writer = getattr(writes, name, None)
    if callable(writer) and getattr(writer, "__module__", None) == writes.__name__:
        return writer
    raise SystemExit(f"no writing job named {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("base_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", help="folder, or table for load_stations, that a writing job writes to")
    args = parser.parse_args()
    spark = build_session(app_name=f"switchyard-{args.job}", master=args.master)
    if args.out:
        find_writer(args.job)(spark, args.base_dir, args.out)
        return
    find_job(args.job)(spark, args.base_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
