"""Column expressions that build contexts, prompts and citations."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    struct,
    substring,
    when,
)

from passagemill.functions.binding import let
from passagemill.functions.text import or_empty
from passagemill.models.templates import ANSWER_TEMPLATE, JUDGE_TEMPLATE

# Formatting for joining, truncating and citing passages.
PASSAGE_SEPARATOR = "\n\n"
TRUNCATION_MARKER = "..."
REFERENCE_FIELDS = ("id", "title", "authors", "year")
UNKNOWN_FIELD = "N/A"
CITATION_TEMPLATE = "- **{title}** ({year}) — *{authors}* — `ID: {id}`"


def fill_template(template: str, **slots: Column | str) -> Column:
    """Replace each ``{slot}`` placeholder in the template with its column, using '' for null.

    Values are inserted literally: braces and percent signs inside them are never expanded.
    """
    parts = []
    for literal, slot, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if slot is None:
            continue
        if slot not in slots:
            raise ValueError(
                f"Unknown slot {{{slot}}}; the template may use {sorted(slots)}"
            )
        parts.append(or_empty(slots[slot]))
    return concat(*parts)


def build_rag_prompt(
    context: Column | str, question: Column | str, template: str = ANSWER_TEMPLATE
) -> Column:
    """Build the prompt for answering a question from its retrieved context."""
    return fill_template(template, context=context, question=question)


def build_judge_prompt(
    question: Column | str,
    context: Column | str,
    answer: Column | str,
    template: str = JUDGE_TEMPLATE,
) -> Column:
    """Build the prompt for scoring an answer against the retrieved context."""
    return fill_template(template, question=question, context=context, answer=answer)


def join_passages(chunks: Column | str) -> Column:
    """Concatenate an array of passage texts into one untruncated context."""
    return array_join(chunks, PASSAGE_SEPARATOR)


def truncate_context(context: Column | str, max_chars: int) -> Column:
    """Truncate the context to ``max_chars`` code points, appending a marker if it was longer."""

    def truncate(text: Column) -> Column:
        truncated = concat(substring(text, 1, max_chars), lit(TRUNCATION_MARKER))
        return when(length(text) > max_chars, truncated).otherwise(text)

    return let(or_empty(context), truncate)


def to_reference(passage: Column) -> Column:
    """Return a struct of the fields identifying a passage's paper, with a placeholder for nulls."""
    placeholder = lit(UNKNOWN_FIELD)
    return struct(
        *(coalesce(passage[name], placeholder).alias(name) for name in REFERENCE_FIELDS)
    )


def format_citation(reference: Column) -> Column:
    """Format a reference as a Markdown bullet."""
    return fill_template(
        CITATION_TEMPLATE, **{name: reference[name] for name in REFERENCE_FIELDS}
    )
