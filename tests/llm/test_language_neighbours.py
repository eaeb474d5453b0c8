"""A text's language doesn't depend on the texts beside it."""

from panelcast.llm.language import identify_language, train_languages


def test_texts_of_marks_alone_change_no_neighbour(spark):
    # Made-up samples of two languages, and a text that holds combining marks and no letter.
    samples = [(1, "haus und hof und haus", "aa"), (2, "casa y campo y casa", "bb")] * 3
    model = train_languages(spark.createDataFrame(samples, "doc_id long, text string, lang string"))
    marks = "́̂ " * 40

    def found(texts):
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        return {r.doc_id: (r.lang_pred, r.score) for r in identify_language(table, model).collect()}

    alone, beside = found(["haus", "casa", None]), found(["haus", "casa", None, marks])
    mixed = found([marks, "haus", marks, "casa", marks])
    assert beside[3] == ("und", 0.0) and {i: beside[i] for i in alone} == alone
    assert (mixed[1], mixed[3]) == (alone[0], alone[1]) and alone[0][0] == "aa" and alone[1][0] == "bb"
