"""Run a corpus query on a data directory and write the result as Parquet to a new directory."""

import argparse
from collections.abc import Sequence

from linkrank.llm import queries
from linkrank.session import build_session
from linkrank.storage import require_absent

_QUERIES = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.bpe_round_trips,
        queries.near_duplicate_classes,
        queries.document_shards,
        queries.benchmark_overlap,
        queries.embedding_components,
        queries.document_token_counts,
        queries.license_findings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m linkrank.llm", description=__doc__)
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session(f"linkrank {args.query}")
    require_absent(spark, args.output)
    _QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
