"""Token counts against the tokenizers library, on texts made up for the test."""

import os
from collections import Counter

from tokenizers import Tokenizer

from kerbside.llm import byte_pairs, packing, token_counts, words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "\n\t", "a", "a" * 5000, "  two  spaces \x1c\x85\xa0 ", "é😀 中文́", "it's <|endoftext|> 's end", "x" + " " * 1_000_000 + "y",
         "the end", "the end", "word " * 2000, "½ cup²  ŉ ɐ 12٣"]


def test_counts_equal_the_library(spark):
    library = Tokenizer.from_file(VOCABULARY)
    docs = spark.createDataFrame([(i // 2 if i else None, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs.repartition(5), VOCABULARY)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = [(i // 2 if i else None, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)]
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got.collect()) == Counter(expected)
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got.collect())
    assert token_counts.count_tokens(docs.limit(0), VOCABULARY).count() == 0


def test_query_counts_every_document(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    library = Tokenizer.from_file(VOCABULARY)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(spark, base).collect()}
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}


def test_summaries_keep_every_frequent_word(spark):
    """Words that make up over one part in the table's size stay, though rare ones fill it many times."""
    rows = [(f"often again {' '.join(f'w{i}x{j}' for j in range(8))}",) for i in range(400)]
    docs = spark.createDataFrame(rows, "text string").repartition(40)
    found = token_counts.frequent_words(docs, size=12)
    assert len(found) <= 12 and " again" in found and ("often" in found)


def test_long_white_space_packs():
    encode = packing._encoder(open(VOCABULARY).read()).encode
    text = "x" + " " * 1_000_000 + "y"
    assert encode(text) == byte_pairs.coder(open(VOCABULARY).read())[0].encode(text)


def test_both_patterns_split_alike():
    text = "".join(map(chr, range(0x250))) + " it's 's'll  \n\n x\t\ty  z 1²½ " + "".join(a + b for a in " a1.'\n\x85\x1c" for b in " as1.'\n\x85é")
    assert words.find_words(text) == words.WORDS.findall(text)
    assert "".join(words.find_words(text + "ɐ中 文")) == text + "ɐ中 文"
