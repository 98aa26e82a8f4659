from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    LANES,
    aggregate_fingerprints,
    remove_paragraphs,
    fingerprint,
    from_hex,
    add_paragraphs,
    estimate_similarity,
    to_hex,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns


def fingerprint_literal(text: str | None):
    return fingerprint(F.lit(text).cast("string"))


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    lines = generate_text(0, 100_000).split("\n")
    equivalent_groups = [
        ["a\nb\nb", "b\n\na\nb\n", "a\nb\nb"],
        ["a\nb"],
        ["a\na\nb"],
        ["ab\nb"],
        [None, "", "\n"],
        ["\n".join(lines), "\n".join(reversed(lines))],
        ["\n".join(lines) + "!"],
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [text for texts in equivalent_groups for text in texts]),
        "sums",
        "digest",
        "lane",
    )
    fingerprints_df = docs_df.select("text", to_hex(fingerprint(F.col("text"))))
    fingerprints = dict(fingerprints_df.collect())
    assert all(
        len({fingerprints[text] for text in texts}) == 1 for texts in equivalent_groups
    )
    assert (
        len(set(fingerprints.values())) == len(equivalent_groups)
        and fingerprints[None] == "0" * 8 * LANES
    )
    assert "Python" not in get_physical_plan(fingerprints_df)
    assert make_documents(spark, []).select(fingerprint(F.col("text"))).collect() == []


def test_incremental_updates_match_recomputed_fingerprint(spark):
    stored = from_hex(to_hex(fingerprint_literal("one\ntwo\ntwo")))
    invariants = [
        add_paragraphs(stored, F.lit("three\nfour"))
        == fingerprint_literal("four\none\ntwo\nthree\ntwo"),
        remove_paragraphs(stored, F.lit("two")) == fingerprint_literal("one\ntwo"),
        remove_paragraphs(stored, F.lit("two\none\ntwo")) == fingerprint_literal(None),
        add_paragraphs(remove_paragraphs(stored, F.lit("absent")), F.lit("absent"))
        == stored,
    ]
    assert all(spark.range(1).select(invariants).first())


def test_aggregate_fingerprint_ignores_document_boundaries(spark):
    texts = ["a\nb", "b", "b", None, "b\nb\nb\na", "a\nb"]
    sources = ["x", "x", "x", "x", None, "y"]
    fingerprints_df = make_documents(spark, texts, source=sources).withColumn(
        "sums", fingerprint(F.col("text"))
    )
    group_fingerprint = aggregate_fingerprints(F.col("sums"))
    comparison_df = fingerprints_df.groupBy("source").agg(
        group_fingerprint == fingerprint_literal("a\nb\nb\nb")
    )
    assert dict(comparison_df.collect()) == {"x": True, None: True, "y": False}
    assert "partial_sum" in get_physical_plan(comparison_df)
    assert fingerprints_df.limit(0).agg(group_fingerprint).first()[0] == [0] * LANES


def test_similarity_reflects_paragraph_overlap(spark):
    def make_paragraphs(start: int) -> str:
        return "\n".join(f"paragraph {number}" for number in range(start, start + 100))

    scores = [
        estimate_similarity(
            fingerprint_literal(make_paragraphs(0)),
            fingerprint_literal(make_paragraphs(start)),
        )
        for start in (0, 10, 50, 100)
    ]
    identical, high_overlap, half_overlap, disjoint, both_empty, one_empty = (
        spark.range(1)
        .select(
            *scores,
            estimate_similarity(fingerprint_literal(""), fingerprint_literal(None)),
            estimate_similarity(fingerprint_literal(""), fingerprint_literal("a")),
        )
        .first()
    )
    assert (identical, both_empty, one_empty) == (1, 1, 0)
    assert 0.8 < high_overlap < 1 and 0.3 < half_overlap < 0.7 and 0 <= disjoint < 0.25
