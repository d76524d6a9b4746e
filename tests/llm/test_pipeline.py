"""The corpus pipeline's language stage, on short texts written for the test."""

from corpus_pipeline import keep_known_languages

TEXTS = {
    "en": ["the cat sat on the mat and looked at the rain", "we went to the market with our friends this morning", "this house has the best view of the whole town"],
    "de": ["der Hund lief durch den Wald und suchte seinen Ball", "wir gingen heute morgen mit den Kindern auf den Markt", "dieses Haus hat die beste Aussicht der ganzen Stadt"],
}


def test_documents_in_unwanted_languages_go_and_the_language_is_stored(spark):
    rows = [(i * 10 + n, text, lang) for n, lang in enumerate(TEXTS) for i, text in enumerate(TEXTS[lang] * 8)]
    new = [(1001, "the friends looked at the house this morning", None), (1002, "der Hund suchte heute den Markt der Stadt", None), (1003, "12 + 3", None), (1004, None, None)]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows + new], "doc_id long, text string, lang string, source string, n_chars long")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect() if r.doc_id > 1000} == {1001: "en", 1002: "de"}
    english = {r.doc_id: r.lang for r in keep_known_languages(spark, docs, "", languages=["en"]).collect()}
    assert set(english.values()) == {"en"} and 1001 in english and 1002 not in english
    none = keep_known_languages(spark, docs.filter("lang IS NULL"), "")
    assert sorted(r.doc_id for r in none.collect()) == [1001, 1002]
    assert keep_known_languages(spark, docs.limit(0), "").count() == 0
