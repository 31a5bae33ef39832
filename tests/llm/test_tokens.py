import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from twofold.llm import sentence_pieces, simple8b, token_counts, token_files
from twofold.llm.text import utf8
from twofold.llm.tokenizers import JsonEncoder, tokenizer_file

TEXTS = [
    None, "", " ", "  two  spaces\n\nand lines ", "It's THE end<|endoftext|> x", "a\xa0b \x1c c", "naïve 😀 ﬁ", "w" * 20_000,
    "same text", "same text", "same \n text", "ab\r\n};\r\n\x00z",
]


def frame(spark):
    rows = [(i, t, "n") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def path(name):
    return os.path.join(tempfile.mkdtemp(prefix="tokens-"), name)


def library_ids(name):
    model = Tokenizer.from_str(tokenizer_file(name).decode())
    return [x.ids for x in model.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_packed_ids_come_back():
    draw = np.random.default_rng(1)
    for size in (0, 1, 4095, 4096, 4097, 9000):
        ids = draw.choice([0, 1, 7, 300, 50_000, 2**32 - 1], size)
        assert np.array_equal(simple8b.unpack(*simple8b.pack(ids), size), ids)


def test_token_files_hold_the_library_ids_in_document_order(spark):
    out = path("ids")
    token_files.write_token_files(frame(spark), out, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    expected, start = [], 0
    for i, ids in enumerate(library_ids("byte_bpe_50k.json")):
        expected.append((i, start, [*ids, 0]))
        start += len(ids) + 1
    assert sorted((r.doc_id, r.start, r.ids) for r in token_files.read_token_files(spark, out).collect()) == expected
    sums = {(r.doc_id, r.n_tokens, r.ids_crc32) for r in token_files.token_checksums(spark, out).collect()}
    assert sums == {(i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, _, ids in expected}


def test_counts_equal_the_library_and_come_from_the_cache(spark):
    cache, content = path("counts"), tokenizer_file("word_bpe_49k.json")
    expected = {(i, len((t or "").encode()), len(ids), len(ids) > 3) for i, (t, ids) in enumerate(zip(TEXTS, library_ids("word_bpe_49k.json")))}
    for _ in range(2):
        found = token_counts.count_tokens(frame(spark), cache, content, limit=3, space_dropped=True)
        assert {tuple(r) for r in found.collect()} == expected
        stored = spark.read.parquet(cache)
        # The three texts that differ only in white space share a count, as do the two blank ones and null.
        assert stored.count() == stored.select("digest").distinct().count() == len(TEXTS) - 4


def test_pieces_equal_the_library_and_decode(spark):
    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    rows = sentence_pieces.encode_documents(frame(spark), tokenizer_file("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: model.encode(t or "") for i, t in enumerate(TEXTS)}
    assert all(r.restored and r.n_pieces == len(r.ids) for r in rows)


def test_ids_do_not_depend_on_the_texts_around():
    draw = np.random.default_rng(3)
    parts = ["foo", "\n", "\n\n", " ", "  ", "\t", "Bar's", "x;", "é", "<|endoftext|>", "12", "\r\n", " foo"]
    texts = ["".join(parts[i] for i in draw.integers(0, len(parts), draw.integers(0, 7))) for _ in range(6000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        content = tokenizer_file(name)
        expected = Tokenizer.from_str(content.decode()).encode_batch(texts, add_special_tokens=False)
        for size in (3, 2000):
            model, found = JsonEncoder(content), []
            for at in range(0, len(texts) if size > 3 else 600, size):
                ids, sizes = model.encode(*utf8(pa.array(texts[at : at + size])))
                found += [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
            assert found == [x.ids for x in expected[: len(found)]]


def test_pieces_of_random_texts_equal_the_library(monkeypatch):
    draw = np.random.default_rng(4)
    parts = ["the", "a", "in", "tion", " ", "  ", "▁", "\n", "é", "😀", "\0", "er", "s", "1", "xyzzy", ".", "internationalisation"]
    texts = ["".join(parts[i] for i in draw.integers(0, len(parts), draw.integers(0, 30))) for _ in range(5000)]
    content = tokenizer_file("piece_bpe_32k.model")
    expected = sentencepiece.SentencePieceProcessor(model_proto=content).encode(texts, num_threads=1)
    for long in (48, 0, 5):
        monkeypatch.setattr(sentence_pieces, "LONG", long)
        ids, sizes = sentence_pieces.SuffixEncoder(content).encode(*utf8(pa.array(texts)))
        found = [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
        assert [(t, a, b) for t, a, b in zip(texts, found, expected) if a != b][:3] == []
