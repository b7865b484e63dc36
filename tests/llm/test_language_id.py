import pytest
from pyspark.sql.functions import col, lit, regexp_replace, trim

from hazeline.llm import queries, web
from hazeline.llm.corpus import read_table
from hazeline.llm.language_id import identify_languages, filter_by_language
from hazeline.llm.language_model import train_language_model
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# This word is equally frequent in every training language, so the text alone cannot identify the language.
SHARED_WORD = "oxxo"


@pytest.fixture
def model(spark):
    rows = [
        (n, f"{generate_text(n, 400, lang)[:1000]} {SHARED_WORD}", lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    edge_case_rows = [
        (None, None, "en"),
        (1, "12 34", "de"),
        (2, generate_text(2, 9), None),
    ]
    return train_language_model(
        spark.createDataFrame(
            rows + edge_case_rows, "doc_id long, text string, lang string"
        ).coalesce(2)
    )


def test_held_out_accuracy(spark, medium_archive):
    docs = read_table(spark, medium_archive, "documents")
    trained_model = train_language_model(
        docs.filter("doc_id % 2 = 0"), sample_per_language=50
    )
    predictions = (
        identify_languages(docs.filter("doc_id % 2 = 1"), trained_model, col("source"))
        .join(docs, "doc_id")
        .collect()
    )
    assert sum(
        row.accepted and row.language == row.lang for row in predictions
    ) >= 0.98 * len(predictions)


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    sites = {
        "en": "https://news.one.com/",
        "de": "http://www.two.com/",
        "fr": "https://blog.three.com/",
    }
    rows = [
        (0, generate_text(n, 30, lang), f"{site}{n}", None)
        for lang, site in sites.items()
        for n in range(40)
    ]
    rows += [(0, generate_text(n, 30, "de"), None, "xx") for n in range(40)]
    rows += [
        (0, generate_text(n, 30, lang), None, None)
        for lang in ("en", "fr")
        for n in range(40)
    ]
    cases = {
        (SHARED_WORD, "HTTP://user@WWW.two.com:80/new", None): "de",
        (SHARED_WORD, "https://shop.three.com/", None): "fr",
        (SHARED_WORD, "https://unseen.example.fr/", None): "fr",
        (SHARED_WORD, "https://unseen.co.uk/", None): "en",
        (SHARED_WORD, None, "fr"): "fr",
        (SHARED_WORD, None, "xx"): "de",
        (generate_text(99, 30, "fr"), "http://www.two.com/guest", "en"): "fr",
    }
    rows += [(doc_id, *case) for doc_id, case in enumerate(cases, 1)]
    pages = spark.createDataFrame(
        rows, "doc_id long, text string, url string, code string"
    ).coalesce(2)
    predictions = (
        identify_languages(pages, model, col("url"), col("code"))
        .filter("doc_id > 0")
        .collect()
    )
    assert [(row.language, row.accepted) for row in sorted(predictions)] == [
        (lang, True) for lang in cases.values()
    ]


def test_training_learns_all_labels_and_raises_above_max_languages(spark):
    # The numbered labels are synthetic.
    rows = [(n, generate_text(n, 30), f"x{n // 2}") for n in range(400)] + [
        (400, generate_text(400, 200, "fr"), "fr")
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(2)
    trained_model = train_language_model(docs)
    assert set(trained_model.languages) == {"und", *(label for _, _, label in rows)}
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, generate_text(1, 50, "fr"))]), trained_model
    )
    assert predictions_df.select("language", "accepted").collect() == [("fr", True)]
    with pytest.raises(ValueError, match="201 language labels"):
        train_language_model(docs, max_languages=200)


def test_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (8, "12 + 34 = 46"), (9, "это совсем другой язык")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    known = [(4, "en"), (4, "en"), (5, "en"), (5, "en"), (None, "de"), (-7, "fr")]
    unknown = [(doc_id, "und", False) for doc_id in (1, 2, 3, None, 8, 9)]
    predictions = (
        identify_languages(docs, model, col("host"))
        .select("doc_id", "language", "accepted")
        .collect()
    )
    assert sort_rows(predictions) == sort_rows(
        [(*row, True) for row in known] + unknown
    )
    filtered_df = filter_by_language(docs, model, wanted=["en", "de"])
    assert filtered_df.columns == [*docs.columns, "lang"]
    assert sort_rows(filtered_df.select("doc_id", "lang").collect()) == sort_rows(
        known[:-1]
    )


def test_filter_fixes_wrong_labels_and_preserves_correct_labels(spark, model):
    rows = [
        (1, generate_text(1, 30, "fr"), "fr"),
        (2, generate_text(2, 30, "de"), "en"),
        (3, "1 2 3", "und"),
        (4, None, "en"),
    ]
    filtered_df = filter_by_language(
        spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(
            1
        ),
        model,
    )
    assert sort_rows(filtered_df.collect()) == [rows[0], (*rows[1][:2], "de")]


def test_empty_input_and_unlabelled_training_data(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    docs = make_documents_df(spark, [(1, generate_text(1, 20))]).withColumn(
        "lang", lit(None).cast("string")
    )
    with pytest.warns(UserWarning, match="No labelled text"):
        empty_model = train_language_model(docs)
    assert identify_languages(docs, empty_model).select(
        "language", "accepted"
    ).first() == ("und", False)


def test_html_and_url_parsing(spark):
    pages = [
        (
            '<HTML class="a" LANG="de-AT"><script>x="</p>"</script><nav>menu</nav><p>Wort&nbsp;eins',
            "https://a.b.example.co.uk/x",
        ),
        ("<html><meta content='fr' http-equiv='Content-Language'><!-- open", "src7"),
        ('<html data-lang="en"><p lang="es">1 < 2', "http://10.0.0.1:8080/"),
        (None, None),
    ]
    html = col("html")
    host = web.extract_host(col("url"))
    text = trim(regexp_replace(web.extract_visible_text(html), " +", " "))
    parsed_df = spark.createDataFrame(pages, "html string, url string").select(
        text,
        web.declared_language(html),
        host,
        web.extract_domain(host),
        web.extract_suffix(host),
    )
    assert list(map(tuple, parsed_df.collect())) == [
        ("Wort eins", "de", "a.b.example.co.uk", "example.co.uk", "uk"),
        ("", "fr", "src7", None, None),
        ("1 < 2", None, "10.0.0.1", None, None),
        (None,) * 5,
    ]


def test_query_covers_documents_and_pages(spark, small_archive):
    predictions = queries.document_languages(spark, small_archive).collect()
    pages = [row for row in predictions if row.page_id is not None]
    assert len(pages) == read_table(spark, small_archive, "pages").count()
    assert (
        len({row.doc_id for row in predictions})
        == len(pages) + read_table(spark, small_archive, "documents").count()
    )
    assert sum(row.language == row.declared_language for row in pages) >= 0.9 * len(
        pages
    )
