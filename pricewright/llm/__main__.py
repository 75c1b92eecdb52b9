"""CLI entry point for the corpus jobs: ``python -m pricewright.llm JOB DATA_DIR [options]``."""

from pricewright.cli import main
from pricewright.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.language_predictions,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.personal_data,
        queries.language_model_scores,
        queries.nearest_embeddings,
        queries.formatted_conversations,
        queries.packing_plan,
        queries.token_records,
        queries.shard_plan,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
