"""Default settings and shared constants for the indexing and evaluation jobs."""

# Indexing.
CATEGORY = "cs.AI"
MIN_SENTENCE_CHARS = 21
MIN_SENTENCES = 2
CHUNK_SENTENCES = 2
SENTENCE_MODEL = "all-MiniLM-L6-v2"
DIMENSION = 384
EMBED_BATCH = 64
LARGE_EMBED_BATCH = 512
UPLOAD_BATCH = 100
SHARDS = 2

# Retrieval.
TOP_K = 7
SCORE_DECIMALS = 6
BATCH_CONTEXT_CHARS = 4000
INTERACTIVE_CONTEXT_CHARS = 6000

# Model calls.
MAX_TOKENS = 512
TEMPERATURE = 0.7
HOSTED_PAUSE_PER_QUESTION = 2.0
ANSWER_ERROR = "Error: "
JUDGE_ERROR = "Evaluation error:"

# Experiment arms (answering with or without retrieved context) and the judge's scoring metrics.
NO_CONTEXT = "no_context"
WITH_CONTEXT = "with_context"
ARMS = (NO_CONTEXT, WITH_CONTEXT)
CRITERIA = ("Relevance", "Accuracy", "Completeness", "Clarity")
OVERALL = "Overall"
METRICS = (*CRITERIA, OVERALL)
