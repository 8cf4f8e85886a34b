"""Entry point for `python -m marquee.llm QUERY --data FOLDER --output FOLDER`."""

from marquee.llm import queries
from marquee.llm.cli import main

QUERIES = (
    queries.source_mix,
    queries.language_id,
    queries.bpe_round_trip,
    queries.token_counts,
    queries.top_inner_products,
    queries.lm_scores,
    queries.near_duplicate_groups,
    queries.approximate_neighbours,
    queries.substring_dedup,
    queries.secret_scan,
)

if __name__ == "__main__":
    main({query.__name__: query for query in QUERIES})
