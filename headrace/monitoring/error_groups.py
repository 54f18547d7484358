"""Group recurring failures by templates mined from their error messages.

Messages with the same cause share their constant tokens but not their variable ones. Tokens are therefore counted
by position among messages of the same length, and any token much rarer than the median token of its message is
replaced with a wildcard (based on Vaarandi, "A data clustering algorithm for mining patterns from event logs",
2003). No pairwise comparison of messages is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    split,
    struct,
    unhex,
)

from headrace.functions.columns import with_column_evaluated_once
from headrace.monitoring.runs import get_final_reports
from headrace.operators.joins import join_skewed
from headrace.storage.scratch import materialize

WILDCARD = "<*>"

# Minimum support for a token to be kept, as a fraction of the median token support in its message.
MIN_RELATIVE_SUPPORT = 0.1
# Tokens containing a digit also need this absolute support, which keeps status codes and masks IDs.
MIN_NUMBER_SUPPORT = 5

_STACK_FRAME = r"\r?\n[ \t]+[^\r\n]*"
_QUOTED_OR_ADDRESS = r"""(?<!\w)'[^']*'|(?<!\w)"[^"]*"|(?<!\S)\S*(?:/|\w\.\w)\S*"""


def _tokenize_message(message: Column) -> Column:
    """Tokenize a message after stripping stack frames and masking quoted names, paths and hosts with wildcards."""
    stripped = regexp_replace(btrim(message, lit(" \t\r\n")), _STACK_FRAME, "")
    return split(regexp_replace(stripped, _QUOTED_OR_ADDRESS, WILDCARD), r"\s+")


def _mine_templates(messages: DataFrame) -> DataFrame:
    """Derive a `template` for each `wording_id` from its `words` and its `failures` count."""
    tokens = messages.selectExpr(
        "wording_id",
        "failures",
        "size(words) AS length",
        "posexplode(words) AS (place, word)",
    )
    token_key = ["length", "place", "word"]
    token_support = (
        tokens.groupBy(*token_key)
        .agg(F.sum("failures").alias("support"))
        .filter("support > 1")
    )
    supports_sql = f"sort_array(filter(words, it -> it.word != '{WILDCARD}').support)"
    is_constant_sql = f"""it.support >= {MIN_RELATIVE_SUPPORT} * typical
                AND (it.support >= {MIN_NUMBER_SUPPORT} OR it.word NOT RLIKE '[0-9]')"""
    with_support = (
        join_skewed(tokens, token_support, token_key, "left")
        .groupBy("wording_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, word, coalesce(support, 1) AS support))) AS words"
            )
        )
    )
    return with_column_evaluated_once(
        with_support,
        "typical",
        f"get({supports_sql}, CAST(size({supports_sql}) DIV 2 AS INT))",
    ).selectExpr(
        "wording_id",
        f"array_join(transform(words, it -> IF({is_constant_sql}, it.word, '{WILDCARD}')), ' ') AS template",
    )


def group_errors(reports: DataFrame) -> DataFrame:
    """Return one row per template with failure and affected load counts, first and last seen, and shortest example."""
    failures = materialize(
        get_final_reports(reports, "started_at", "error_message")
        .filter("failed")
        .withColumn("words", _tokenize_message(col("error_message")))
        .withColumn("wording_id", unhex(sha2(array_join("words", " "), 256)))
    )
    message_counts = failures.groupBy("wording_id", "words").agg(
        count("*").alias("failures")
    )
    return (
        join_skewed(failures, _mine_templates(message_counts), ["wording_id"])
        .groupBy("template")
        .agg(
            count("*").alias("failures"),
            count_distinct("spec_id").alias("specs"),
            count_if(col("error_message").rlike(_STACK_FRAME)).alias(
                "with_stack_trace"
            ),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
            F.min(struct(length("error_message"), "error_message"))[
                "error_message"
            ].alias("example"),
        )
    )
