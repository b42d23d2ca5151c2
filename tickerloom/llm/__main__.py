"""CLI entry point: ``python -m tickerloom.llm JOB DATA_DIR [options]``."""

from tickerloom.cli import main
from tickerloom.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.predict_quality,
        jobs.predict_languages,
        jobs.judge_page_urls,
        jobs.find_exact_duplicates,
        jobs.strip_repeated_lines,
        jobs.find_near_duplicates,
        jobs.search_embeddings,
        jobs.format_conversations,
        jobs.tokenize_documents,
        jobs.pack_documents,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
