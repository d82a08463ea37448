import html
import re

import pytest

from tests.llm.corpora import collect_by_id
from tests.support import assert_matches_sql, collect_records
from zonelytics.llm import queries, sql
from zonelytics.llm.queries import read_table

REFERENCE_SQL_BY_QUERY = {
    queries.document_perplexities: sql.DOCUMENT_PERPLEXITIES_SQL,
    queries.document_contamination: sql.DOCUMENT_CONTAMINATION_SQL,
    queries.exact_duplicate_documents: sql.EXACT_DUPLICATE_DOCUMENTS_SQL,
}

EXPECTED_COLUMNS = {
    queries.document_token_counts: "n_pre_tokens:bigint,n_tokens:bigint",
    queries.near_duplicate_documents: "fingerprint:string,component_id:bigint",
    queries.document_token_digests: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.document_repeats: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", EXPECTED_COLUMNS)
def test_queries_return_expected_schema_and_one_non_null_row_per_document(
    spark, data_dir, query
):
    result = query(spark, data_dir)
    assert (
        result.schema.simpleString()
        == f"struct<doc_id:bigint,{EXPECTED_COLUMNS[query]}>"
    )
    assert (
        result.toArrow().drop_null().num_rows
        == read_table(spark, data_dir, "documents").count()
    )


@pytest.mark.parametrize(
    ("query", "predicted", "table", "truth", "accuracy"),
    [
        (queries.document_languages, "lang_pred", "documents", "lang", 0.98),
        (queries.document_quality, "predicted", "labels", "quality", 0.96),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, predicted, table, truth, accuracy):
    predictions = collect_by_id(query(spark, data_dir).filter("held_out"), predicted)
    labels = collect_by_id(read_table(spark, data_dir, table), truth)
    is_correct = [
        prediction == labels[doc_id]
        for doc_id, prediction in predictions.items()
        if doc_id in labels
    ]
    assert len(is_correct) > 50 and sum(is_correct) >= accuracy * len(is_correct)


def test_extracted_main_text_matches_article_element(spark, data_dir):
    def extract_article_text(page_html):
        blocks = re.search("<article>(.*)</article>", page_html, re.S)[1].split("<p>")
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in collect_records(read_table(spark, data_dir, "pages"))
    }
    actual = {
        row["page_id"]: (row["text"], row["n_chars"])
        for row in collect_records(queries.page_main_texts(spark, data_dir))
    }
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}
