"""Synthetic text generators, noise injection, and reference implementations of operator metrics."""

import random

SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si to vü wa xe yo zu ña".split()
DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def random_words(seed, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(seed, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def add_typos(
    text: str, max_edits: int, rng: random.Random, alphabet: str = "qzé"
) -> str:
    """Apply up to ``max_edits`` random insertions, deletions or substitutions to the text."""
    for _ in range(max_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def replace_random_words(text: str, n_words: int, rng: random.Random) -> str:
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_words):
        words[pos] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(3)


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``text``, or to its closest substring if ``anywhere``."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (pattern_char != text_char),
                )
            )
    return min(row) if anywhere else row[-1]


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(node_ids, edges) -> dict:
    labels = {node_id: node_id for node_id in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
