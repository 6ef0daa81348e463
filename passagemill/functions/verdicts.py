"""Score parsing and failure detection for free-text answers and judge verdicts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    element_at,
    lit,
    map_entries,
    map_from_entries,
    regexp_extract_all,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
)

from passagemill.defaults import ANSWER_ERROR, JUDGE_ERROR, OVERALL
from passagemill.functions.binding import let
from passagemill.functions.text import LINE_BREAKS, WHITE_SPACE, or_empty

# A score line starts with "- Metric: D/5" after any indentation. The rest of the line is ignored.
_LINE_START = f"[{LINE_BREAKS}][{WHITE_SPACE}&&[^{LINE_BREAKS}]]*+"
_SCORE_LINE = _LINE_START + r"- ([\p{L}\p{N}_]++: [0-9])/5"
_OVERALL_LINE = _LINE_START + f"- {OVERALL}: ([0-9])/5"


def parse_verdict_scores(evaluation: Column | str) -> Column:
    """Parse a verdict into a map from metric to score.

    Metrics are ordered by first occurrence. A repeated metric takes its last score.
    """

    def build_score_map(lines: Column) -> Column:
        def build_entry(metric: Column) -> Column:
            metric_lines = F.filter(
                lines, lambda line: substring_index(line, ":", 1) == metric
            )
            score = substring(element_at(metric_lines, -1), -1, 1).cast("int")
            return struct(metric.alias("metric"), score.alias("score"))

        metrics = array_distinct(
            transform(lines, lambda line: substring_index(line, ":", 1))
        )
        return map_from_entries(transform(metrics, build_entry))

    return let(_extract_line_matches(evaluation, _SCORE_LINE), build_score_map)


def overall_score(evaluation: Column | str) -> Column:
    """Return the score on the verdict's last Overall line, or null if there is none."""
    return try_element_at(
        _extract_line_matches(evaluation, _OVERALL_LINE), lit(-1)
    ).cast("int")


def compare_verdicts(no_context: Column, with_context: Column) -> Column:
    """Align two score maps by metric, for charting.

    ``no_context`` determines the metrics and their order. Scores missing from ``with_context``
    default to 0, so these values are for display only and must not be averaged.
    """
    return transform(
        map_entries(no_context),
        lambda entry: struct(
            entry["key"].alias("metric"),
            entry["value"].alias("no_context"),
            coalesce(with_context[entry["key"]], lit(0)).alias("with_context"),
        ),
    )


def answer_failed(answer: Column | str) -> Column:
    """Check whether the answer is the error message from a failed model call."""
    return or_empty(answer).startswith(ANSWER_ERROR)


def verdict_failed(evaluation: Column | str) -> Column:
    """Check whether the verdict is the error message from a failed judge call."""
    return or_empty(evaluation).startswith(JUDGE_ERROR)


def _extract_line_matches(evaluation: Column | str, pattern: str) -> Column:
    """Extract the capture group from each line, prepending a newline so the first can match too."""
    return regexp_extract_all(concat(lit("\n"), or_empty(evaluation)), lit(pattern), 1)
