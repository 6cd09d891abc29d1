"""Run one corpus operator on a folder of tables."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter

from duewatch.llm import queries
from duewatch.session import build_session

ENTRY_POINTS = {
    function.__name__: function
    for function in (
        queries.url_verdicts,
        queries.page_texts,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.line_dedup,
        queries.substring_dedup,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.token_histogram,
        queries.source_mixture,
    )
}

if __name__ == "__main__":
    parser = ArgumentParser(
        prog="duewatch.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {function.__doc__}" for name, function in ENTRY_POINTS.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("command", choices=ENTRY_POINTS, metavar="COMMAND")
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    given = parser.parse_args()
    result = ENTRY_POINTS[given.command](build_session(), given.data_dir)
    if given.save:
        result.write.parquet(given.save)
    else:
        result.show(truncate=40)
