"""Run one query over a folder of rental tables and write its rows as Parquet.

    python -m reelcount <query> <tables folder> <output folder> [--mode overwrite]

``<query>`` is any function name of ``reelcount.runs``; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect

from reelcount import runs
from reelcount.session import build_session


def query_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(runs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == runs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelcount", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--list", action="store_true", help="print the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return
    if args.query not in query_names() or not args.tables or not args.out:
        parser.error("give a known query, a tables folder and an output folder")
    spark = build_session(f"reelcount-{args.query}")
    getattr(runs, args.query)(spark, args.tables).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
