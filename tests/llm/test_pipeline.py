import corpus_pipeline
from reelrank.llm import jobs
from reelrank.sources.tables import load


def test_every_stage_keeps_the_columns_and_only_drops_rows(spark, odd):
    docs = load(spark, odd, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert tokens.count() == before and "token_ids" in tokens.columns


def test_jobs_return_every_document(spark, odd):
    n = load(spark, odd, "documents").count()
    for job in (
        jobs.tokenized_documents,
        jobs.near_duplicate_documents,
        jobs.licensed_documents,
        jobs.rule_checked_documents,
        jobs.contaminated_documents,
        jobs.scored_documents,
        jobs.documents_without_boilerplate,
        jobs.secrets_in_documents,
    ):
        assert job(spark, odd).count() == n, job.__name__
