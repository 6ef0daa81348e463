"""Default prompt templates. Every job that uses one accepts a parameter to override it."""

ANSWER_TEMPLATE = """\
Below are excerpts from research papers, followed by a reader's question. Write a full and exact \
answer that rests on the excerpts alone. Where they leave the question open, say so plainly, and \
never make anything up.

Context:
{context}

Question:
{question}

Answer:"""

JUDGE_TEMPLATE = """\
Grade the answer below. The excerpts were retrieved for the question and show what it is about.

Question: {question}

Context:
{context}

Answer:
{answer}

Give a whole number from 1 (poor) to 5 (excellent) for Relevance (does the answer keep to what \
the excerpts say?), Accuracy, Completeness and Clarity. Add an Overall grade on the same scale, in \
which Relevance counts most. Reply with exactly these lines, putting a digit in place of each N:

- Relevance: N/5
- Accuracy: N/5
- Completeness: N/5
- Clarity: N/5
- Overall: N/5

Explanation: your reasons, in a sentence or two"""
