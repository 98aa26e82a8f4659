import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language import identify_language, train_dictionaries
from tallyhouse.llm.queries import predicted_languages
from tallyhouse.sources.tables import read_table
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns

LANGUAGES = ["aa", "bb", "cc", "aa"] * 30


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [generate_text(seed, 60, lang) for seed, lang in enumerate(LANGUAGES)]
    return make_documents(
        spark, [*texts, "unlabelled", None, "123"], lang=[*LANGUAGES, None, "dd", "dd"]
    )


def test_dictionaries_are_bounded_and_ignore_duplicates_and_partitioning(labelled):
    dictionaries = train_dictionaries(labelled, excerpts=5)
    assert list(dictionaries)[0] == "aa" and set(dictionaries) == {"aa", "bb", "cc"}
    assert all(500 < len(sample.decode()) < 5 * 257 for sample in dictionaries.values())
    assert (
        train_dictionaries(labelled.union(labelled).repartition(7), excerpts=5)
        == dictionaries
    )
    with pytest.raises(ValueError):
        train_dictionaries(labelled, max_languages=2)


def test_predicts_from_full_text_and_rejects_ambiguous_documents(spark, labelled):
    expected = {
        generate_text(500, 30, "bb"): ("bb", True),
        generate_text(501, 30, "cc").upper().replace(" ", "!! "): ("cc", True),
        f"{generate_text(502, 2000, 'aa')} {generate_text(503, 100_000, 'bb')}": (
            "bb",
            True,
        ),
        "x": ("aa", False),
        **dict.fromkeys([None, "", "12 ½ 🙂 _"], ("und", False)),
    }
    docs_df = with_conflicting_columns(
        make_documents(spark, [*expected, *expected]), "lang_pred", "margin", "accepted"
    )
    rows = identify_language(docs_df, train_dictionaries(labelled)).collect()
    assert [(row.lang_pred, row.accepted) for row in rows] == [*expected.values()] * 2
    assert all(0 <= row.margin <= 1 for row in rows)


def test_single_language_uses_no_dictionary_baseline_and_empty_model_rejects_all(
    spark, labelled
):
    docs_df = make_documents(
        spark, [generate_text(600, 80, "aa"), generate_text(601, 80, "cc")]
    )
    single_language_model = train_dictionaries(labelled.filter("lang = 'aa'"))
    assert [
        row.accepted
        for row in identify_language(docs_df, single_language_model).collect()
    ] == [True, False]
    assert train_dictionaries(make_documents(spark, [])) == {}
    assert {
        (row.lang_pred, row.accepted)
        for row in identify_language(docs_df, {}).collect()
    } == {("und", False)}
    assert (
        identify_language(make_documents(spark, []), single_language_model).collect()
        == []
    )


def test_held_out_accuracy(spark, medium_dir):
    held_out_df = predicted_languages(spark, medium_dir).filter("held_out")
    eval_df = held_out_df.join(read_table(spark, medium_dir, "documents"), "doc_id")
    accuracy, acceptance_rate = eval_df.agg(
        F.avg(F.expr("int(lang = lang_pred)")), F.avg(F.expr("int(accepted)"))
    ).first()
    assert accuracy > 0.97 and acceptance_rate > 0.95
