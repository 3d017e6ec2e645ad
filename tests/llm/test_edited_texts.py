"""The document fingerprint query against a plain loop over small made-up rows."""

import hashlib
import os

import pytest

from kerbside.llm.edited_texts import document_fingerprints
from kerbside.llm.spot_signatures import fingerprint, likeness


@pytest.mark.parametrize("rows", [
    [],
    [(5, "one text only, and it follows itself")],
    [(3, "the cat sat on the mat " * 60), (10**12, None), (-4, ""), (4, "a é\U0001f600 b of the end"), (900, "the cat sat on the mat " * 60)],
    [(10**17 if i == 99 else i, f"the text {i} is one of many with close ids " * 3) for i in range(100)],
    [(i * i, f"the number {i} is followed by a number of others " * (i % 7)) for i in range(700)],
])
def test_matches_plain_loop(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    found = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    texts = [(k, t or "") for k, t in sorted(rows)]
    assert len(found) == len(texts)
    for (key, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        tail = len(text) // 4
        edited = text[:len(text) - tail] + after[:tail]
        row = found[key]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert row.near_edited == likeness(fingerprint(text), fingerprint(edited))
        assert row.near_next == likeness(fingerprint(text), fingerprint(after))


def test_repeated_and_null_ids(spark, tmp_path):
    """Equal ids follow each other by a hash of the text, whatever order the rows come in."""
    rows = [(1, "the first of the two"), (1, "the second of the two"), (None, "a text without an id"), (2, None), (1, "the first of the two")]
    found = []
    for i, order in enumerate((rows, rows[::-1])):
        path = str(tmp_path / str(i))
        spark.createDataFrame(order, "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
        found.append(sorted(map(repr, document_fingerprints(spark, path).collect())))
    assert found[0] == found[1] and len(found[0]) == len(rows)
