"""Queries on logged requests and their search candidates: hits, contexts, references, prompts."""

from pyspark.sql import DataFrame, SparkSession

from passagemill.functions.prompts import build_judge_prompt
from passagemill.operators import hits
from passagemill.operators.embedding import filter_valid_questions
from passagemill.operators.inference import prepare_judge_inputs, expand_arms
from passagemill.operators.sketches import find_frequent_questions
from passagemill.sources.tables import read_table, read_tables

# Same placeholders as the default templates, without the instructions.
MINIMAL_ANSWER_TEMPLATE = "Context:\n{context}\n\nQuestion:\n{question}\n\nAnswer:"
MINIMAL_JUDGE_TEMPLATE = (
    "Question: {question}\n\nContext:\n{context}\n\nAnswer:\n{answer}"
)


def merge_shard_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each request's top hits across all shards, with passage text and metadata."""
    candidates, points = read_tables(spark, tables_dir, "search_hits", "points")
    merged = hits.merge_shard_hits(candidates).select(
        "ask_id", "rank", "point_id", "score"
    )
    return hits.attach_payload(merged, points)


def build_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the model context for each logged request, truncated to the length limit."""
    requests, passages = _load_requests_and_passages(spark, tables_dir)
    return hits.build_context(requests.select("ask_id"), passages, "ask_id")


def collect_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect the sources of each logged request's context as records and formatted citations."""
    requests, passages = _load_requests_and_passages(spark, tables_dir)
    return hits.collect_references(requests.select("ask_id"), passages, "ask_id")


def context_cut_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report cited passages that were truncated or dropped by a context length limit."""
    passages = hits.get_retrieved_passages(
        *read_tables(spark, tables_dir, "search_hits", "points")
    )
    return hits.find_truncated_passages(passages, "ask_id")


def paper_retrieval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count search hits per paper, including papers that are never retrieved."""
    candidates, points = read_tables(spark, tables_dir, "search_hits", "points")
    return hits.count_hits_by_paper(hits.merge_shard_hits(candidates), points)


def build_answer_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build two prompts for each valid logged question: one without context and one with."""
    requests, passages = _load_requests_and_passages(spark, tables_dir)
    contexts = hits.build_context(filter_valid_questions(requests), passages, "ask_id")
    return expand_arms(contexts, MINIMAL_ANSWER_TEMPLATE).select(
        "ask_id", "arm", "prompt"
    )


def build_judge_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the judge prompt for each stored answer, using its request's retrieved context."""
    judged = read_table(spark, tables_dir, "judged_answers")
    answers = prepare_judge_inputs(
        judged, *_load_requests_and_passages(spark, tables_dir)
    )
    prompt = build_judge_prompt("question", "context", "answer", MINIMAL_JUDGE_TEMPLATE)
    return answers.select("answer_id", "ask_id", "arm", prompt.alias("prompt"))


def approx_frequent_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the most frequent questions, whose answers are worth precomputing."""
    return find_frequent_questions(read_table(spark, tables_dir, "question_log"))


def _load_requests_and_passages(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    table_names = ("question_log", "search_hits", "points")
    requests, candidates, points = read_tables(spark, tables_dir, *table_names)
    return requests, hits.get_retrieved_passages(candidates, points)
