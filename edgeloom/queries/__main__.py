"""``python -m edgeloom.queries [NAME TABLES] [--output FOLDER]``: list the queries, or run one."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

import edgeloom.queries
from edgeloom.jobs.output import PREVIEW_ROWS, write_table
from edgeloom.session import build_session


def discover_queries() -> dict[str, Callable]:
    """Return this package's public functions with signature ``(spark, sf_dir)``, keyed by name."""
    modules = pkgutil.iter_modules(edgeloom.queries.__path__, "edgeloom.queries.")
    return {
        name: function
        for module in (
            importlib.import_module(module_info.name) for module_info in modules
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the named query and print its first rows, or list all queries if no name is given."""
    queries = discover_queries()
    parser = argparse.ArgumentParser(prog="edgeloom.queries", description=main.__doc__)
    parser.add_argument("name", nargs="?", choices=queries, metavar="NAME")
    parser.add_argument(
        "tables", nargs="?", metavar="TABLES", help="folder of Parquet tables"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="also store the result as FOLDER/NAME"
    )
    options = parser.parse_args(arguments)
    if options.name is None:
        for name, query in queries.items():
            print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")
        return
    if options.tables is None:
        parser.error("a query needs the folder of its tables")
    result = queries[options.name](
        build_session(f"edgeloom {options.name}"), options.tables
    )
    if options.output:
        result = write_table(result, options.output, options.name)
    result.show(PREVIEW_ROWS, truncate=80)


if __name__ == "__main__":
    main()
