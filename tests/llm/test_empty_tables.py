"""Every operator gives an empty table for an empty one."""

import pytest

from twofold.llm import chat, decontamination, html_text, quality_model, quality_rules, sentence_pieces, token_counts, token_files
from twofold.llm.tokenizers import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string"


def token_file_rows(docs, folder):
    token_files.write_token_files(docs, f"{folder}/ids", tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(docs.sparkSession, f"{folder}/ids")


OPERATORS = {
    "token_files": (DOCS, token_file_rows),
    "page_text": ("page_id long, html string", lambda pages, _: html_text.extract_text(pages)),
    "leaks": (DOCS, lambda docs, _: decontamination.find_leaks(docs, docs.sparkSession.createDataFrame([(1, "a b c d e")], "item_id long, text string"))),
    "token_counts": (DOCS, lambda docs, folder: token_counts.count_tokens(docs, f"{folder}/cache", tokenizer_file("word_bpe_49k.json"), 9)),
    "quality_rules": (DOCS, lambda docs, _: quality_rules.judge_documents(docs)),
    "pieces": (DOCS, lambda docs, _: sentence_pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))),
    "quality_model": (DOCS, lambda docs, _: quality_model.score_quality(docs, docs.sparkSession.createDataFrame([], "doc_id long, quality int"), 0.3)),
    "chat": ("conv_id long, turn long, role string, text string", lambda turns, _: chat.format_conversations(turns)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables(spark, tmp_path, name):
    schema, apply = OPERATORS[name]
    assert apply(spark.createDataFrame([], schema), str(tmp_path)).collect() == []
