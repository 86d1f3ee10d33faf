"""Run one query over a folder of governance tables and write its result.

    python -m jobgov <query> <base_dir> <output_path> [--format parquet|json|csv]

``base_dir`` holds <table>.parquet files; the result is written in full to
``output_path`` (replacing what is there).  ``python -m jobgov --list``
prints the query names.
"""

from __future__ import annotations

import argparse
import inspect

from jobgov import runners
from jobgov.session import build_session


def query_names() -> list[str]:
    return sorted(n for n, f in vars(runners).items()
                  if inspect.isfunction(f) and f.__module__ == runners.__name__
                  and not n.startswith("_") and not n.startswith("read_"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m jobgov", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="print the query names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(query_names()))
        return
    if not (args.query and args.base_dir and args.output):
        parser.error("query, base_dir and output are required")
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = build_session()
    df = getattr(runners, args.query)(spark, args.base_dir)
    df.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
