"""The whole preparation of a text collection, from raw documents to token ids."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from tokenizers import Tokenizer

from tillroll.llm import bpe


def test_all_stages_return_token_ids_that_decode_to_the_texts(spark, odd_dir):
    rows = corpus_pipeline.run(spark, odd_dir).collect()
    library = Tokenizer.from_file(bpe.vocabulary_path())
    for r in rows:
        assert len(r.ids) == r.n_tokens
        text = library.decode(r.ids, skip_special_tokens=False)
        assert hashlib.sha256(text.encode()).hexdigest() == r.decoded_sha256
    assert any(r.ids for r in rows)


def test_encoded_texts_keep_the_librarys_ids(spark, odd_docs, odd_texts):
    library = Tokenizer.from_file(bpe.vocabulary_path())
    found = {r.doc_id: r.ids for r in corpus_pipeline.encode_texts(spark, odd_docs, "").collect()}
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in odd_texts.items()}
