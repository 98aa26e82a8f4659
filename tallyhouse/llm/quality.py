"""A quality classifier whose decisions can be read: a few weighted rules over statistics of the text.

Both the statistics and the fitted rules are built-in expressions, so scoring a corpus is one scan with
no shuffle and no Python.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns, evaluate_once
from tallyhouse.llm.frames import (
    WORD_PATTERN,
    hash_sample,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from tallyhouse.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

STATISTICS = (
    "n_words",
    "chars_per_word",
    "words_per_line",
    "distinct_word_share",
    "distinct_line_share",
    "doubled_word_share",
    "short_word_share",
    "capitals_per_word",
    "digits_per_word",
    "symbols_per_word",
    "stops_per_word",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` of each row's whole `text`, as doubles. They are all 0 for a null or empty text.

    Rows are independent, so repeated rows stay repeated. Other columns pass through, unless they bear
    one of the new names.
    """
    name = unique_column_name(docs, "parts")
    text = text_or_empty()
    parts = {
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.array_remove(F.split(text, "\n"), ""),
    }
    words = F.col(name)["words"]
    lines = F.col(name)["lines"]

    def per(count: Column, items: Column) -> Column:
        return count / F.greatest(F.size(items), F.lit(1))

    statistics = {
        "n_words": F.size(words).cast("double"),
        "chars_per_word": per(F.length(text), words),
        "words_per_line": per(F.size(words), lines),
        "distinct_word_share": per(F.size(F.array_distinct(words)), words),
        "distinct_line_share": per(F.size(F.array_distinct(lines)), lines),
        "doubled_word_share": per(
            F.size(
                F.filter(words, lambda word, place: word == F.get(words, place - 1))
            ),
            words,
        ),
        "short_word_share": per(
            F.size(F.filter(words, lambda word: F.length(word).between(2, 3))), words
        ),
        "capitals_per_word": per(F.regexp_count(text, F.lit(r"\p{Lu}")), words),
        "digits_per_word": per(F.regexp_count(text, F.lit("[0-9]")), words),
        "symbols_per_word": per(
            F.regexp_count(text, F.lit(r"[!#$%&*+/<=>@\[\\\]^_`{|}~]")), words
        ),
        "stops_per_word": per(
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit("."))), words
        ),
    }
    split = docs.withColumn(name, evaluate_once(F.struct(*alias_columns(parts))))
    return with_struct_fields(split, F.struct(*alias_columns(statistics))).drop(name)


def fit_quality_rules(
    measured: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Learn `labels.quality`, 0 or 1, from documents that have their statistics, matched by `doc_id`.

    At most `max_examples` labelled documents are used, chosen by hash, so reruns agree. Labels that are
    null or match no document are ignored. Repeated rows count once, and conflicting labels by their mean.
    """
    known = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    examples = hash_sample(
        measured.select("doc_id", *STATISTICS).join(known, "doc_id"), max_examples
    )
    sample = examples.toArrow().sort_by("place")
    statistics = {name: np.asarray(sample[name], float) for name in STATISTICS}
    return fit_rule_ensemble(statistics, np.asarray(sample["quality"], float))


def score_quality(
    measured: DataFrame, rules: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the chance of good quality, and `predicted`: 1 if it is at least `threshold`, else 0."""
    scored = measured.withColumn("score", rules.score())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
